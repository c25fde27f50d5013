"""Jobs that each apply one operator to a full corpus table and return a compact report."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.ann import build_vector_index, find_nearest_neighbours
from halfstar.llm.bpe import load_tokenizer, with_round_trip
from halfstar.llm.clustering import cluster_points, init_centroids, quantize
from halfstar.llm.fingerprints import cluster_by_fingerprint
from halfstar.llm.language import fit_language_model, with_language
from halfstar.llm.license_templates import MENTION_TEMPLATES
from halfstar.llm.licenses import build_license_index, with_licenses
from halfstar.llm.near_dedup import cluster_near_duplicates
from halfstar.llm.packing import split_into_pieces, pack_pieces
from halfstar.llm.periodic_runs import with_periodic_runs
from halfstar.llm.pii import BASE_KINDS, with_pii_spans
from halfstar.llm.secret_scan import scan_for_secrets
from halfstar.llm.simhash import MAX_DISTANCE, cluster_by_simhash
from halfstar.llm.tables import read_documents, read_embeddings, read_labels
from halfstar.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, with_toxicity


def secret_report(spark: SparkSession, data_dir: str, findings_path: str) -> DataFrame:
    """Score candidate secrets with a classifier trained on a Parquet table of labelled findings."""
    labelled_findings = spark.read.parquet(findings_path)
    return scan_for_secrets(
        read_documents(spark, data_dir), labelled_findings, path="source"
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 50
) -> DataFrame:
    """Find the 5 nearest neighbours of each embedding whose id is divisible by ``query_every``."""
    embeddings = read_embeddings(spark, data_dir)
    queries = embeddings.where(F.col("vec_id") % query_every == 0)
    return find_nearest_neighbours(queries, build_vector_index(embeddings))


def fingerprint_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar documents by matching the bands of their fingerprints."""
    return cluster_by_fingerprint(read_documents(spark, data_dir))


def near_duplicates(
    spark: SparkSession, data_dir: str, min_percent: int = 85
) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_documents(spark, data_dir), min_percent)


def simhash_duplicates(
    spark: SparkSession, data_dir: str, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate cluster."""
    clusters = cluster_by_simhash(read_documents(spark, data_dir), max_distance)
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    dimension: int = 64,
    n_clusters: int = 8,
    seed: int = 3,
) -> DataFrame:
    """Return each embedding's cluster, squared distance, cluster inertia and centroid digest."""
    points = quantize(read_embeddings(spark, data_dir), dimension)
    clustering = cluster_points(points, init_centroids(points, n_clusters, seed))
    inertias = clustering.inertias()
    digests = [
        sha256(",".join(map(str, c)).encode()).hexdigest() for c in clustering.centroids
    ]
    return clustering.members.withColumns(
        {
            "cluster_inertia": F.get(F.lit(inertias).cast("array<bigint>"), "cluster"),
            "inertia": F.lit(sum(inertias)).cast("long"),
            "centroid_sha256": F.get(F.lit(digests).cast("array<string>"), "cluster"),
        }
    )


def collapsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated word runs and its text with each run cut to one period."""
    docs_with_runs = with_periodic_runs(read_documents(spark, data_dir))
    return docs_with_runs.select("doc_id", "n_words", "runs", "collapsed")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token checksum."""
    docs = read_documents(spark, data_dir)
    pieces = split_into_pieces(docs, load_tokenizer(tokenizer_file), token_bytes=4)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = with_round_trip(
        read_documents(spark, data_dir), load_tokenizer(tokenizer_file)
    )
    return encoded.select(
        "doc_id",
        _count(F.col("ids")).alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and top score; ``base`` columns cover mentions only."""
    docs = read_documents(spark, data_dir)
    mentions = F.filter(
        "licenses", lambda match: match["template"] < len(MENTION_TEMPLATES)
    )
    scanned = with_licenses(docs, build_license_index(docs)).withColumn(
        "mentions", mentions
    )
    return scanned.select(
        "doc_id",
        "n_words",
        _count(F.col("mentions")).alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        _concat_distinct("mentions.label").alias("base_labels"),
        _concat_distinct("licenses.label").alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _in_fold(1, of=3))
    predictions = with_language(docs, fit_language_model(docs.where("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for those in ``BASE_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return with_pii_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        *(_count(filter_spans(kind)).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` labels from training."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity(docs, read_labels(spark, data_dir).where(~_in_fold(0, of=5)))
    return with_toxicity(docs, model).select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _count(values: Column) -> Column:
    return F.size(values).cast("long")


def _concat_distinct(labels: str) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
