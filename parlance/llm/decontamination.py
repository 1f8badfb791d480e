"""Find passages of test benchmarks in training documents.

Texts are compared as lower-case word sequences. Every run of ``width`` words
of a benchmark item is a window; an item with fewer words is one window.

The scan looks up short grams first. A window of 10 words, wherever it
starts, covers a whole 5-gram that begins at every sixth word of the
document, so only those grams are looked up, in a hash set of the benchmark's
5-grams that travels to every task. Around each find the full windows are
verified word by word. Text and hits stay in one row: nothing is shuffled.

A set holds at most MAX_SET windows. A larger benchmark takes further passes
over the documents, so memory stays bounded and nothing is left out.

Defined results: a null text, or one without words, has no windows and no
hits; repeated rows are judged alike; an empty benchmark marks nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from parlance.functions.jsonval import keep_where
from parlance.llm.columns import keeping_others
from parlance.llm.components import checkpointed

WIDTH = 10
MAX_SET = 50_000
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters that separate words: all but digits and letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-case words; only A-Z change case."""
    ascii_only = F.octet_length(text) == F.length(text)
    pieces = F.split(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL)), _BETWEEN)
    return F.filter(F.coalesce(pieces, F.array().cast("array<string>")), lambda word: word != "")


def benchmark_windows(benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """(window, n_words, items): every distinct window text, its length and the items that hold it."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    sized = items.withColumn("n_words", F.least(F.size("words"), F.lit(width)))
    starts = sized.withColumn("start", F.explode(F.expr("sequence(1, size(words) - n_words + 1)")))
    return (
        starts.select("item_id", "n_words", F.array_join(F.slice("words", F.col("start"), F.col("n_words")), " ").alias("window"))
        .groupBy("window", "n_words").agg(F.collect_set("item_id").alias("items"))
    )


def _add_hits(docs: DataFrame, windows: list[str], size: int) -> DataFrame:
    """Append to ``_hits`` where windows of ``size`` words occur in ``_words``."""
    gram = (size + 1) // 2
    grams = {" ".join(words[i:i + gram]) for words in (window.split(" ") for window in windows) for i in range(size - gram + 1)}
    quoted = [", ".join(f"'{text}'" for text in sorted(texts)) for texts in (grams, set(windows))]  # words hold no quotes
    found = f"""
        flatten(transform(
            filter(sequence(1, size(_words) - {gram - 1}, {size - gram + 1}),
                   at -> array_join(slice(_words, at, {gram}), ' ') IN ({quoted[0]})),
            at -> filter(transform(sequence(greatest(1, at - {size - gram}), greatest(1, least(at, size(_words) - {size - 1}))),
                                   start -> struct(start, {size} AS n_words, array_join(slice(_words, start, {size}), ' ') AS window)),
                         hit -> hit.window IN ({quoted[1]}))))"""
    return docs.withColumn("_hits", F.when(F.size("_words") >= size, F.array_distinct(F.concat("_hits", F.expr(found)))).otherwise(F.col("_hits")))


def with_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``docs`` with ``_words`` (its words) and ``_hits`` (start, n_words, window) of every occurrence.

    Filter the result only after writing it or with ``keep_where``: a plain
    filter is pushed below the scan and repeats it for every word.
    """
    marked = docs.withColumns({"_words": words_of(F.col("text")),
                               "_hits": F.expr("cast(array() as array<struct<start: int, n_words: int, window: string>>)")})
    sizes = {row["n_words"]: row["count"] for row in windows.groupBy("n_words").count().collect()}
    first = True
    for size, count in sorted(sizes.items()):
        blocks = -(-count // MAX_SET)
        for block in range(blocks):
            own = windows.where((F.col("n_words") == size) & (F.pmod(F.xxhash64("window"), F.lit(blocks)) == block))
            marked = marked if first else checkpointed(marked)
            marked, first = _add_hits(marked, [row["window"] for row in own.select("window").collect()], size), False
    return marked


def report(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit (words inside an occurrence) and the item ids found, as sorted text."""
    windows = checkpointed(benchmark_windows(benchmark, width))
    covered = F.expr("size(array_distinct(flatten(transform(_hits, hit -> sequence(hit.start, hit.start + hit.n_words - 1)))))")
    scanned = checkpointed(with_hits(docs.select("doc_id", "text"), windows).select(
        "doc_id", F.size("_words").cast("long").alias("n_words"), covered.cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct("_hits.window")).alias("found")))
    # Documents with the same finds share one list of items.
    finds = scanned.where("n_hit > 0").select("found").distinct()
    items = (
        finds.withColumn("window", F.explode("found")).join(windows, "window")
        .select("found", F.explode("items").alias("item")).groupBy("found")
        .agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    )
    return (
        scanned.where("n_hit > 0").join(items, "found").select("doc_id", "n_words", "n_hit", "items")
        .union(scanned.where("n_hit = 0").select("doc_id", "n_words", "n_hit", F.array().cast("array<string>")))
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window."""
    windows = checkpointed(benchmark_windows(benchmark, width))

    def clean(rows: DataFrame) -> DataFrame:
        marked = with_hits(rows, windows).select(*rows.columns, (F.size("_hits") == 0).alias("_clean"))
        return keep_where(marked, "_clean").drop("_clean")

    return keeping_others(docs, clean)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document of the ``documents`` table."""
    found = report(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
