"""Quality rules: plain text counts, then a log-likelihood ratio of hashed word n-grams.

Two multinomials over hashed one- and two-word n-grams are counted: one over every document, one
over documents labelled as good.  A document's score is the mean log ratio of its n-grams, so long and
short documents compare.  Everything runs as built-in expressions; the model is one array of fixed
length that the second pass holds as a literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.llm.key_bitmap import with_keys

#: Hash buckets of the n-gram counts.
BUCKETS = 1 << 15

#: Documents whose mean log ratio lies below this are rejected.
LEAST_RATIO = -0.2


def _word_arrays(text: str) -> dict[str, Column]:
    return {"_words": F.expr(f"array_remove(split(coalesce(`{text}`, ''), '[ \\\\t-\\\\r]+'), '')")}


#: Hashes of neighbouring words, from the hashes of single words.
_PAIRS = "CASE WHEN size(_hashes) < 2 THEN array() ELSE transform(sequence(1, size(_hashes) - 1), i -> xxhash64(_hashes[i - 1], _hashes[i])) END"


def with_text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``quality``: counts over the whole text; ``_hashes`` and ``_pairs`` have its n-grams.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words in
    five-word windows that the text holds twice or more).  Null texts count as empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumns(_word_arrays(text))
    hashed = split.withColumns(
        {
            "_hashes": F.expr("transform(_words, w -> xxhash64(w))"),
            "_lines": F.filter(F.split(body, "\n"), lambda line: line.rlike("[^ \\t-\\r]")),
            "_plain": F.struct(
                F.size("_words").cast("long").alias("n_words"),
                F.length(F.translate(body, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
                (F.length(body) - F.length(F.translate(body, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            ),
        }
    ).drop("_words")
    paired = hashed.withColumns(
        {"_pairs": F.expr(_PAIRS), "_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")}
    ).drop("_lines")
    windows = paired.withColumn(
        "_windows",
        F.expr(
            "CASE WHEN size(_hashes) < 5 THEN array() ELSE "
            "transform(sequence(0, size(_hashes) - 5), i -> xxhash64(_pairs[i], _pairs[i + 2], _hashes[i + 4])) END"
        ),
    )
    ordered = windows.withColumn(
        "_ordered",
        F.expr(
            "CASE WHEN size(array_distinct(_windows)) = size(_windows) THEN array() "
            "ELSE sort_array(transform(_windows, (x, i) -> struct(x, i))) END"
        ),
    ).drop("_windows")
    places = F.expr(
        "sort_array(transform(filter(_ordered, (e, k) -> (k > 0 AND _ordered[greatest(k - 1, 0)].x = e.x) "
        "OR (k < size(_ordered) - 1 AND _ordered[least(k + 1, size(_ordered) - 1)].x = e.x)), e -> e.i))"
    )
    repeats = F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit(-5).alias("last")),
        lambda done, at: F.struct((done["n"] + F.least(F.lit(5), at - done["last"])).alias("n"), at.alias("last")),
        lambda done: done["n"].cast("long"),
    )
    counts = F.struct("_plain.*", F.col("_dup_lines").alias("n_dup_lines"), repeats.alias("n_repeat_words"))
    return ordered.withColumn("quality", counts).drop("_plain", "_dup_lines", "_ordered")


def _gram_counts(docs: DataFrame, text: str) -> DataFrame:
    """How many n-grams of the texts fall into each bucket."""
    words = docs.select(*[c.alias(n) for n, c in _word_arrays(text).items()]).select(F.expr("transform(_words, w -> xxhash64(w))").alias("_hashes"))
    grams = words.select("_hashes", F.expr(_PAIRS).alias("_pairs")).select(F.explode(F.concat("_hashes", "_pairs")).alias("gram"))
    return grams.groupBy(F.col("gram").bitwiseAND(BUCKETS - 1).cast("int").alias("bucket")).agg(F.count("*").alias("n"))


def ratio_model(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row with the log ratio of target to corpus probability for every bucket.

    ``trusted`` has the ids of good documents; all of them count.
    """
    docs = docs.select(key, text)
    corpus = _gram_counts(docs, text).select("bucket", F.col("n").alias("corpus"), F.lit(0).cast("long").alias("target"))
    ids = trusted.select(key).dropna().distinct()
    chosen = with_keys(docs, ids, key).join(ids.hint("merge"), key, "left_semi")
    target = _gram_counts(chosen, text).select("bucket", F.lit(0).cast("long").alias("corpus"), F.col("n").alias("target"))
    counts = corpus.union(target).groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target"))
    dense = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left").fillna(0)
    rows = dense.agg(F.sort_array(F.collect_list(F.struct("bucket", "corpus", "target"))).alias("rows"))
    totals = rows.withColumns(
        {
            "c": F.expr("aggregate(rows, 0L, (s, r) -> s + r.corpus)"),
            "t": F.expr("aggregate(rows, 0L, (s, r) -> s + r.target)"),
        }
    )
    return totals.select(
        F.expr(
            f"CASE WHEN t = 0 THEN transform(rows, r -> 0D) ELSE transform(rows, r -> ln((r.target + 0.5D) / (t + {BUCKETS // 2})) "
            f"- ln((r.corpus + 0.5D) / (c + {BUCKETS // 2}))) END"
        ).alias("ratios")
    )


def judge_quality(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Add ``quality`` (counts, ``base_failed``, ``kept`` and ``ratio``) to every document.

    A document fails the base rules with fewer than ten words or with over a fifth of its words in
    repeated windows.  Of the others, those with a mean log ratio under ``least_ratio`` are rejected.
    Null and empty texts fail; repeated rows are each judged; an empty ``trusted`` rejects nothing more.
    """
    ratios = ratio_model(docs, trusted, key, text).first()["ratios"]
    model = F.split(F.lit(",".join(f"{x:.3f}" for x in ratios)), ",").cast("array<double>")
    counted = with_text_counts(docs, text)
    total = lambda grams: F.aggregate(grams, F.lit(0.0), lambda done, gram: done + F.get(model, gram.bitwiseAND(BUCKETS - 1).cast("int")))
    mean = (total("_hashes") + total("_pairs")) / F.greatest(F.size("_hashes") + F.size("_pairs"), F.lit(1))
    scored = counted.withColumn("_ratio", mean).drop("_hashes", "_pairs")
    failed = (F.col("quality.n_words") < 10) | (100 * F.col("quality.n_repeat_words") > 20 * F.col("quality.n_words"))
    kept = ~failed & (F.col("_ratio") >= least_ratio)
    return scored.withColumn("quality", F.struct("quality.*", failed.alias("base_failed"), kept.alias("kept"), F.col("_ratio").alias("ratio"))).drop("_ratio")


def trusted_documents(spark, folder: str) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 AND toxic = 0").select("doc_id")


def quality_report(spark, folder: str) -> DataFrame:
    """Counts, the n-gram ratio and the verdict for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs, trusted_documents(spark, folder)).select("doc_id", "quality.*")
