"""Readers and writers of the shipped text formats: tab-delimited logs read by
field position, the tab-delimited blacklist, and U+0001-delimited pair files
stored one folder per day."""
