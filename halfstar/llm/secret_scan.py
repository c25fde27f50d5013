"""Secret scanning with a random forest that filters false positives from the regex matches.

Run :func:`halfstar.llm.secret_candidates.find_candidates`, label a sample of its findings, fit a
filter on that sample, then use the filter to score all candidates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.secret_candidates import find_candidates
from halfstar.llm.secret_features import Finding, FindingFeaturizer
from halfstar.llm.texts import to_valid_utf8
from halfstar.llm.training_sample import sample_by_byte_budget, text_bytes
from halfstar.operators.vectors import matrix_to_lists
from halfstar.sources.workspace import materialize

MIN_SCORE = 0.5
SAMPLE_BYTES = 512 << 10
N_TREES = 40
MAX_DEPTH = 12


@dataclass(frozen=True)
class SecretFilter:
    features: FindingFeaturizer
    forest: RandomForestClassificationModel


def fit_secret_filter(
    findings: DataFrame, label: str = "is_secret", sample_bytes: int = SAMPLE_BYTES
) -> SecretFilter | None:
    """Train on findings with ``path``, ``before``, ``value``, ``after`` and a boolean label.

    Uses at most ``sample_bytes`` of distinct findings per label. Unlabelled findings are ignored
    and null texts are treated as empty. Returns None unless both classes are present.
    """
    labelled = findings.select(
        *_finding_text_columns(), F.col(label).cast("int").alias("label")
    )
    keyed = (
        labelled.where("label IN (0, 1)")
        .distinct()
        .withColumns(
            {
                "key": F.xxhash64(*Finding._fields),
                "n_bytes": text_bytes(F.concat(*Finding._fields)),
            }
        )
    )
    # The sample is small, and a single sorted partition makes training reproducible on any cluster.
    sample = (
        sample_by_byte_budget(keyed, sample_bytes)
        .repartition(1)
        .sortWithinPartitions("key", "label")
    )
    sample = materialize(sample.select(*Finding._fields, "label"))
    rows = sample.collect()
    labels = [row["label"] for row in rows]
    if len(set(labels)) < 2:
        return None
    featurizer = FindingFeaturizer([Finding(*row[:-1]) for row in rows], labels)
    training_df = materialize(sample.select("label", _build_feature_vector(featurizer)))
    classifier = RandomForestClassifier(
        numTrees=N_TREES, maxDepth=MAX_DEPTH, featureSubsetStrategy="onethird", seed=0
    )
    # Copy the model to drop its training summary. The summary references the SparkSession, which
    # Spark 4.1 cannot serialize for tasks once any job in the session has observed metrics.
    return SecretFilter(featurizer, classifier.fit(training_df).copy())


def with_secret_scores(
    candidates: DataFrame,
    secret_filter: SecretFilter | None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add the model's ``score`` (0 to 1) and an ``is_secret`` flag, preserving other columns.

    Null texts are treated as empty and invalid UTF-8 bytes as U+FFFD. If ``secret_filter`` is None,
    every candidate scores 1, so none is ruled out.
    """
    if secret_filter is None:
        scored = candidates.withColumn("score", F.lit(1.0))
    else:
        row_struct = F.struct("*").alias("candidate")
        features_df = candidates.drop("score").select(
            row_struct, _build_feature_vector(secret_filter.features)
        )
        score = vector_to_array(F.col("probability"))[1].alias("score")
        scored = secret_filter.forest.transform(features_df).select(
            "candidate.*", score
        )
    return scored.withColumn("is_secret", F.col("score") >= min_score)


def scan_for_secrets(
    docs: DataFrame, labelled: DataFrame, path: str = "path"
) -> DataFrame:
    """Find all candidate secrets and classify them with a filter trained on ``labelled`` findings.

    The output contains only a digest of each value, so it can be shared.
    """
    scored = with_secret_scores(
        find_candidates(docs, path=path), fit_secret_filter(labelled)
    )
    digest = F.sha2("value", 256).alias("value_sha256")
    return scored.select("doc_id", "start", "end", "rule", digest, "score", "is_secret")


def _build_feature_vector(featurizer: FindingFeaturizer) -> Column:
    def featurize(*columns: pa.Array) -> pa.Array:
        findings = map(Finding, *(column.to_pylist() for column in columns))
        return matrix_to_lists(
            np.array([featurizer.of(finding) for finding in findings], float)
        )

    return array_to_vector(
        F.arrow_udf(featurize, "array<double>")(*_finding_text_columns())
    ).alias("features")


def _finding_text_columns() -> list[Column]:
    return [
        F.coalesce(to_valid_utf8(name), F.lit("")).alias(name)
        for name in Finding._fields
    ]
