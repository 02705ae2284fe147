from prefpairs.cli import main

main()
