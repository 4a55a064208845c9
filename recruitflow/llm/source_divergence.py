"""How far the sources of a language differ in their words, and by which words.

Arrow's compute functions count terms inside each task: lower case, split, dictionary and
hash grouping.  Spark merges the partial counts and deals the terms of a language out to
shards.  A shard lays its counts out as one table of sources by terms and sums what each
pair of sources differs by there.  All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recruitflow.llm.spans import slices
from recruitflow.llm.tables import read, stored

#: What parts terms once A-Z are in lower case: all of ASCII but a-z.
SEPARATORS = r"[\x00-\x60\x7B-\x7F]+"
#: A language keeps terms that so many of its documents have.
MIN_DOCUMENTS = 30
#: Added to each count, and the shares' scale.
SMOOTHING, SCALE = 5, 1_000_000_000
#: Most telling terms listed per source.
TOP_TERMS = 50
#: Partial counts that a task holds before it passes them on.
HELD_ROWS = 1 << 19
#: Cells (sources times terms) of a shard: about the first, and never more than the second.
SHARD_CELLS, MOST_CELLS = 1 << 16, 1 << 22

_GROUP = ["lang", "source", "term"]
PARTIAL = "lang string, source string, term string, n long, documents long"


def _count_slice(batch: pa.RecordBatch) -> pa.Table:
    # Copied, because ascii_lower misreads large strings that start within a buffer.
    batch = batch.take(pa.array(np.arange(batch.num_rows)))
    words = pc.split_pattern_regex(pc.ascii_lower(batch.column("text").cast(pa.large_string())), SEPARATORS)
    terms = pc.list_flatten(words)
    whole = pc.not_equal(terms, "")
    encoded = terms.filter(whole).dictionary_encode()
    found = pa.table({"row": pc.list_parent_indices(words).filter(whole), "term": encoded.indices})
    per_row = found.group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
    table = pa.table({"lang": batch.column("lang").take(per_row.column("row")),
                      "source": batch.column("source").take(per_row.column("row")),
                      "term": per_row.column("term"), "n": per_row.column("count_all")})
    counts = table.group_by(_GROUP, use_threads=False).aggregate([("n", "sum"), ("n", "count")])
    return pa.table([counts.column("lang"), counts.column("source"),
                     encoded.dictionary.take(counts.column("term").combine_chunks()).cast(pa.string()),
                     counts.column("n_sum"), counts.column("n_count")], names=[*_GROUP, "n", "documents"])


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0

    def merged() -> list[pa.RecordBatch]:
        table = pa.concat_tables(held).group_by(_GROUP, use_threads=False).aggregate(
            [("n", "sum"), ("documents", "sum")])
        return table.select([*_GROUP, "n_sum", "documents_sum"]).rename_columns([*_GROUP, "n", "documents"]).to_batches()

    for batch in slices(batches):
        held.append(_count_slice(batch))
        rows += held[-1].num_rows
        if rows >= HELD_ROWS:
            yield from merged()
            held, rows = [], 0
    if held:
        yield from merged()


def scaled_shares(counts: np.ndarray, totals: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(SCALE * (count + SMOOTHING) / (total + SMOOTHING * terms)), by long division.

    Three steps by a thousand keep every number within 64 bits.
    """
    whole = totals + SMOOTHING * terms
    shares, rest = np.divmod(counts + SMOOTHING, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        shares = shares * 1000 + digits
    return shares + 1


DIVERGENCES = "lang string, source string, part string, item string, value long"


def _diverge(key: tuple, counts: pa.Table, groups: pa.Table) -> pa.Table:
    """Differences over the terms of one shard: all pairs of sources, and each source's top terms."""
    sources = groups.column("source").combine_chunks()
    terms = sorted(pc.unique(counts.column("term")).to_pylist())
    table = np.zeros((len(sources), len(terms)), np.int64)
    table[pc.index_in(counts.column("source"), sources).to_numpy(),
          pc.index_in(counts.column("term"), pa.array(terms, pa.string())).to_numpy()] = counts.column("n").to_numpy()
    totals, kept = groups.column("total").to_numpy(), groups.column("terms")[0].as_py()
    rows = []
    if terms:
        own = scaled_shares(table, totals[:, None], kept)
        common = scaled_shares(table.sum(axis=0), totals.sum(), kept)
    for place in range(len(sources)):
        values = np.abs(own - own[place]).sum(axis=1) if terms else np.zeros(len(sources), np.int64)
        others = np.flatnonzero(np.arange(len(sources)) != place)
        rows.append((place, "pair", sources.take(pa.array(others)), values[others]))
        if terms:
            more = own[place] - common
            telling = np.flatnonzero((table[place] > 0) & (more > 0))
            telling = telling[np.lexsort((telling, -more[telling]))][:TOP_TERMS]
            rows.append((place, "term", pa.array([terms[i] for i in telling], pa.string()), more[telling]))
    sizes = [len(items) for _, _, items, _ in rows]
    return pa.table({
        "lang": pa.repeat(key[0], sum(sizes)),
        "source": sources.take(pa.array(np.repeat([place for place, *_ in rows], sizes))),
        "part": pa.array(np.repeat([part for _, part, *_ in rows], sizes), pa.string()),
        "item": pa.concat_arrays([items.cast(pa.string()) for _, _, items, _ in rows]),
        "value": pa.array(np.concatenate([values for *_, values in rows]), pa.int64())})


def term_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                    min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, for every (lang, source) in ``docs``.

    Part ``pair`` lists every other source of the language, with the summed difference of
    both sources' shares (scaled to a thousand million) over all terms that at least
    ``min_documents`` documents of the language have.  Part ``term`` lists the terms that
    a source uses most beyond the language as a whole.  Null values are empty strings, and
    each row is a document.
    """
    named = docs.select(*(F.coalesce(F.col(f"`{column}`").cast("string"), F.lit("")).alias(name)
                          for column, name in ((text, "text"), (lang, "lang"), (source, "source"))))
    counts = stored(named.mapInArrow(_partial_counts, PARTIAL).groupBy(*_GROUP).agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents")), "term-counts")
    common = counts.groupBy("lang", "term").agg(F.sum("documents").alias("held")).where(
        F.col("held") >= min_documents).select("lang", "term")
    kept = stored(counts.join(common, ["lang", "term"], "left_semi").select(*_GROUP, "n"), "kept-terms")

    sizes = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    sources = named.select("lang", "source").distinct()
    per_lang = sources.groupBy("lang").agg(F.count("*").alias("sources")).join(sizes, "lang", "left").select(
        "lang", F.coalesce("terms", F.lit(0)).alias("terms"), "sources")
    least = F.greatest(F.lit(SHARD_CELLS) / F.col("sources"), F.least("sources", F.lit(MOST_CELLS) / F.col("sources")))
    shards = stored(per_lang.withColumn("shards", F.greatest(F.lit(1), F.ceil(F.col("terms") / least)).cast("int")),
                    "term-shards")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (sources.join(totals, ["lang", "source"], "left").join(shards, "lang")
              .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), "terms",
                      F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")))
    dealt = kept.join(shards.select("lang", "shards"), "lang").select(
        *_GROUP, "n", F.pmod(F.xxhash64("term"), "shards").cast("int").alias("shard"))
    found = stored(dealt.groupBy("lang", "shard").cogroup(groups.groupBy("lang", "shard"))
                   .applyInArrow(_diverge, DIVERGENCES), "divergences")
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = found.where("part = 'term'").withColumn("rank", place).where(F.col("rank") <= TOP_TERMS)
    return pairs.withColumn("rank", place).unionByName(terms)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergences between all sources of each language of the documents."""
    return term_divergence(read(spark, folder, "documents").select("lang", "source", "text"))
