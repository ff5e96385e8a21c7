"""One job per text operator, over the landed tables: ``job(spark, folder) -> DataFrame``.

Each job applies its operator to every row of its table and reduces the findings to
plain columns, so that results can be compared between runs. Jobs that learn keep a
fixed share of the labels or texts, chosen by a checksum of the id, out of training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (context_mixing, decontamination, exact_dedup, guess_cost, licenses, near_duplicates, packing, pieces, quality, tables,
               toxicity, warc, whitening)


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row is kept out of training."""
    return F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(folds)) == fold


def _predictions(scores: DataFrame, held: Column, limit: float = 0.3) -> DataFrame:
    return scores.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out."""
    docs, held = tables.documents(spark, folder), held_out("doc_id", 4, 2)
    model = toxicity.train_toxicity(docs, tables.labels(spark, folder).where(~held))
    return _predictions(toxicity.toxicity_scores(docs, model), held, toxicity.TOXIC_FROM)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out."""
    docs, held = tables.documents(spark, folder), held_out("doc_id", 5, 0)
    model = quality.train_quality(docs, tables.labels(spark, folder).where(~held))
    return _predictions(quality.quality_scores(docs, model), held)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(tables.documents(spark, folder))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group that is equal but for white space."""
    return exact_dedup.exact_duplicates(tables.documents(spark, folder))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of benchmark passages."""
    found = decontamination.benchmark_overlap(tables.documents(spark, folder), tables.benchmark(spark, folder))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a model of six sevenths of them."""
    docs, held = tables.documents(spark, folder), held_out("doc_id", 7, 2)
    found = context_mixing.language_scores(docs, ~held)
    return found.select("doc_id", held.alias("held_out"), *found.columns[1:])


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids, checked by decoding them."""
    return pieces.encode_pieces(tables.documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets, counted by kind and listed as ``kind:start:end``."""
    found = guess_cost.scan_secrets(tables.documents(spark, folder))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    spans = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    fixed = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select("doc_id", of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"),
                        of_kind("hex").alias("n_hex"), F.sha2(spans(fixed), 256).alias("base_sha256"),
                        spans(F.col("secrets")).alias("spans"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or contains."""
    return licenses.scan_licenses(tables.documents(spark, folder))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, as the archives give them back."""
    return warc.archive_pages(tables.pages(spark, folder)).drop("url", "payload")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    pieces = packing.token_pieces(tables.documents(spark, folder))
    return packing.place_pieces(tables.stored(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "token-pieces"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the first 16 principal components, one row for each component."""
    vectors = tables.read_table(spark, folder, "embeddings")
    model = whitening.fit_whitening(vectors, "embedding", components=16)
    found = whitening.whiten(vectors, model, "vec_id", "embedding")
    return found.select("vec_id", F.lit(model.n).cast("long").alias("n"), "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.element_at(F.lit(model.explained), F.col("place") + 1).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
