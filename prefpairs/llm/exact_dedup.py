"""Exact duplicates by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Every text is cut into blocks of a fixed size.  The distinct blocks are sorted
and numbered, so equal blocks get one integer name and different blocks get
different ones.  Then adjacent names are paired and the distinct pairs are
numbered in turn, until each text has a single name.  Two texts have the same
name after the same number of levels exactly if they are equal: no hash decides.

A 64-bit fingerprint only screens the texts first.  One whose fingerprint
occurs once cannot equal another, so it needs no name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefpairs.tables import Workspace, materialize

BLOCK_CHARS = 4096
SPACE = r"[\x20\x09-\x0D]+"


def _named(items: DataFrame, keys: list[str], work: Workspace) -> DataFrame:
    """The distinct values of ``keys``, sorted and numbered: each has an integer ``name`` of its own.

    Ranges of a hash deal the values to tasks, so that planning the sort samples
    short numbers instead of whole blocks.
    """
    ordered = items.select(*keys).distinct().repartitionByRange(F.xxhash64(*keys)).sortWithinPartitions(*keys)
    return work.store(ordered.withColumn("name", F.monotonically_increasing_id()), "names")


def block_names(texts: DataFrame, row: str, text: str, work: Workspace, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(row, level, name)``: rows agree in level and name exactly if their texts are equal.

    ``row`` identifies a row of ``texts``; ``text`` must not be null.  The result
    can be read until ``work`` is closed.
    """
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = F.when(F.length(text) == 0, F.array(F.lit(""))).otherwise(blocks)
    parts = texts.select(F.col(row).alias("row"), blocks.alias("b")).select(
        "row", (F.size("b") - 1).alias("last"), F.posexplode("b").alias("pos", "part"))
    names = _named(parts, ["part"], work)
    current = work.store(parts.join(names, "part").select("row", "last", "pos", "name"), "level")
    level, finished = 0, []
    while True:
        finished.append(current.where("last = 0").select("row", F.lit(level).alias("level"), "name"))
        longer = current.where("last > 0")
        if longer.limit(1).count() == 0:
            break
        pairs = longer.groupBy("row", "last", F.floor(F.col("pos") / 2).alias("pos")).agg(
            F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
        names = _named(pairs, ["left", "right"], work)
        current = work.store(
            pairs.join(names, ["left", "right"]).select(
                "row", F.floor(F.col("last") / 2).alias("last"), "pos", "name"), "level")
        level += 1
    out = finished[0]
    for more in finished[1:]:
        out = out.union(more)
    return out


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, "")


def _texts(docs: DataFrame, payload: list[str]) -> DataFrame:
    """Each document's normalised text with its fingerprint."""
    return docs.select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).alias("_chars"), normalised(F.col("text")).alias("_text"),
        F.struct(F.lit(0).alias("_"), *payload).alias("_payload")).withColumn("_print", F.xxhash64("_text"))


def _shared_prints(texts: DataFrame) -> DataFrame:
    """The fingerprints that occur more than once."""
    return texts.groupBy("_print").count().where("count > 1").select("_print", F.lit(True).alias("_s"))


def _numbered(texts: DataFrame) -> DataFrame:
    """The rows with a number and a digest; ``texts`` has ``_s``, and only rows where it is set keep their text."""
    return texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "_chars", "_payload",
        F.sha2("_text", 256).alias("text_sha256"), F.when(F.col("_s"), F.col("_text")).alias("_text"))


def _grouped(rows: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Groups the numbered rows that have a text; ``store`` writes the tables that the result reads."""
    with Workspace(rows.sparkSession, "exact_dedup") as work:
        names = store(block_names(rows.where("_text is not null"), "row", "_text", work), "names")
    named = rows.drop("_text").join(names, "row")
    groups = store(
        named.groupBy("level", "name").agg(
            F.min(F.struct((-F.col("_chars")).alias("c"), F.col("doc_id").isNull().alias("n"), "doc_id", "row")).alias("best"),
            F.count(F.lit(1)).alias("group_size")), "groups")
    return named.join(groups, ["level", "name"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("best.row") == F.col("row")).alias("kept"),
        "text_sha256", "_payload")


def exact_duplicates(docs: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """Finds the documents whose texts are equal but for white space.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored unless
    ``payload`` names them.  Returns one row per row of ``docs``: ``doc_id``,
    ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and the payload.

    Of equal texts the row with the most code points stays, then the least
    doc_id (a null one last), then one of the repeated rows.  Rows without text
    are equal to each other.  An empty table gives an empty result.
    """
    payload = payload or []
    texts = _texts(docs, payload)
    with Workspace(docs.sparkSession, "exact_dedup") as work:
        shared = work.store(_shared_prints(texts), "shared")
        rows, _ = materialize(_numbered(texts.join(shared, "_print", "left")), "exact_dedup", "rows")
    several = _grouped(rows, lambda df, what: materialize(df, "exact_dedup", what)[0])
    single = rows.where("_text is null").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
        "text_sha256", "_payload")
    return several.union(single).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256", *[F.col("_payload")[c].alias(c) for c in payload])


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Only texts with a shared fingerprint are written for the comparison.  The
    result reads all others from ``docs`` again, so no copy of the corpus is left.
    """
    # The columns travel as one, so that none clashes with those of the result.
    texts = _texts(docs.select("doc_id", "text", F.struct(*docs.columns).alias("all_columns")), ["all_columns"])
    shared, _ = materialize(_shared_prints(texts), "exact_dedup", "shared")
    with Workspace(docs.sparkSession, "exact_dedup") as work:
        rows = work.store(_numbered(texts.join(shared, "_print")), "rows")
        several, _ = materialize(_grouped(rows, work.store).where("kept").select("_payload"), "exact_dedup", "several")
    single = texts.join(shared, "_print", "left_anti").select("_payload")
    return single.union(several).select("_payload.all_columns.*")
