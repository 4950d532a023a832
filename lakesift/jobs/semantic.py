"""Classify column extracts, store their semantic profiles, and evaluate them against manual labels."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, when

from lakesift.functions.names import extract_column
from lakesift.functions.patterns import SEMANTIC_TYPES
from lakesift.jobs.vocabulary import load_classifier
from lakesift.operators.ranking import top_k
from lakesift.operators.semantic import evaluation, prediction
from lakesift.operators.semantic.extracts import (
    preview_extracts,
    summarize_extracts,
    parse_manifests,
)
from lakesift.sources import semantic_profiles
from lakesift.sources.extracts import (
    bad_counts,
    read_extracts,
    read_in_batches,
    read_manifests,
    write_extracts,
)
from lakesift.sources.files import small_file_scans
from lakesift.sources.labels import (
    labeling_sheet,
    read_filled_sheet,
    read_labels,
    read_manual_labels,
    write_labeling_sheet,
)
from lakesift.sources.reports import write_csv
from lakesift.sources.tables import table_path
from lakesift.workspace import materialize

# Maps each prediction mode to whether it uses the true type as a hint.
MODES = {"hinted": True, "blind": False}


def export_extracts(spark: SparkSession, extracts: str, output: str) -> DataFrame:
    """Write each extract as gzip text under ``extracts``, then read the files back and summarize them."""
    write_extracts(read_extracts(spark, extracts), f"{output}/extracts")
    with small_file_scans(spark):
        summaries = [
            materialize(summarize_extracts(batch))
            for batch in read_in_batches(spark, f"{output}/extracts")
        ]
    return reduce(DataFrame.union, summaries)


def check_extracts(spark: SparkSession, extracts: str, output: str) -> DataFrame:
    """Validate a directory of extracts and write records whose count is not a whole number to ``bad_counts``."""
    invalid_records = materialize(bad_counts(spark, extracts))
    write_csv(invalid_records, f"{output}/bad_counts")
    return invalid_records


def make_labeling_sheet(
    spark: SparkSession,
    manifests: str,
    extracts: str,
    output: str,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Write the first ten values and counts of each listed extract to ``labeling_sheet`` for manual labeling."""
    previews = materialize(
        preview_extracts(
            read_extracts(spark, extracts), read_manifests(spark, manifests)
        )
    )
    write_labeling_sheet(
        labeling_sheet(previews, encoding), f"{output}/labeling_sheet", encoding
    )
    return previews


def import_filled_sheet(
    spark: SparkSession,
    sheet: str,
    extracts: str,
    lexicons: Sequence[str],
    keywords: Sequence[str],
    output: str,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Import a completed labeling sheet and profile its extracts, using the ``true_type`` column as a hint.

    Labels are written to ``column_labels.parquet``, which other jobs accept as ``labels``, and profiles to
    ``semantic_profiles/hinted``. Records with a blank or unknown label are written to the ``to_relabel`` sheet.
    Records are deduplicated by extract, keeping the first.
    """
    label = col("true_type")
    status = (
        when(label.isNull(), "blank")
        .when(label.isin(*SEMANTIC_TYPES), "valid")
        .otherwise("unknown")
    )
    records = materialize(
        top_k(read_filled_sheet(spark, sheet, encoding), ["file"], ["label_no"], 1)
    )
    labels = records.select("label_no", col("file").alias("file_ref"), label)
    labels.write.mode("overwrite").parquet(table_path(output, "column_labels"))
    to_relabel = records.where(status != "valid").select("file", "freq_item", label)
    write_labeling_sheet(to_relabel, f"{output}/to_relabel", encoding)

    renamed = records.withColumnRenamed("file", "file_name")
    extract_labels = renamed.select(
        "file_name", extract_column("file_name").alias("column_name"), label
    )
    histograms = prediction.histograms(
        read_extracts(spark, extracts), load_classifier(spark, lexicons, keywords)
    )
    profiles = prediction.semantic_profiles(
        histograms.join(extract_labels, "file_name"), hints=True
    )
    semantic_profiles.write_semantic_profiles(
        profiles, _profiles_path(output, "hinted")
    )
    predictions = _read_stored_profiles(spark, output, "hinted").select(
        "file_name", "prediction_type"
    )
    report = renamed.select(
        "file_name", array_join("values", "|").alias("sheet_values"), label
    )
    return report.withColumn("label_status", status).join(
        predictions, "file_name", "left"
    )


def profile_columns(
    spark: SparkSession,
    manifests: str,
    extracts: str,
    labels: str,
    lexicons: Sequence[str],
    keywords: Sequence[str],
    output: str,
    modes: Sequence[str] = ("hinted",),
    added_rules: Sequence[str] = (),
) -> DataFrame:
    """Write each listed extract's histogram, true type and prediction to ``semantic_profiles/<mode>``.

    Mode ``hinted`` uses the true type as a hint, and ``blind`` disables hints. Values are classified once,
    regardless of the number of modes. ``added_rules`` lists files with additional patterns or proposed types;
    an invalid pattern is reported before anything is written. Returns the stored profiles of the first mode.
    """
    hint_flags = [MODES[mode] for mode in modes]
    classifier = load_classifier(spark, lexicons, keywords, added_rules)
    histograms = prediction.build_listed_histograms(
        read_extracts(spark, extracts),
        read_manifests(spark, manifests),
        read_labels(spark, labels),
        classifier,
    )
    if len(modes) > 1:
        histograms = materialize(histograms)
    for mode, use_hints in zip(modes, hint_flags):
        semantic_profiles.write_semantic_profiles(
            prediction.semantic_profiles(histograms, use_hints),
            _profiles_path(output, mode),
        )
    return semantic_profiles.flatten_semantic_profiles(
        _read_stored_profiles(spark, output, modes[0])
    )


def try_added_rules(
    spark: SparkSession,
    manifests: str,
    extracts: str,
    lexicons: Sequence[str],
    keywords: Sequence[str],
    added_rules: Sequence[str],
    output: str,
) -> DataFrame:
    """Profile the listed extracts with ``added_rules`` and no labels, and report the impact of those rules.

    Profiles are written to ``semantic_profiles/blind``. Returns each extract's prediction before and after adding
    the rules, the weight reclassified from ``other``, and the weight reclassified from the remaining types.
    """
    candidate = load_classifier(spark, lexicons, keywords, added_rules)
    baseline = load_classifier(spark, lexicons, keywords)
    manifest_entries = parse_manifests(read_manifests(spark, manifests)).select(
        "file_name", "column_name"
    )
    transitions = materialize(
        prediction.compute_type_transitions(
            read_extracts(spark, extracts), baseline, candidate
        ).join(manifest_entries, "file_name")
    )
    histograms = prediction.sum_by_type(
        transitions, manifest_entries.columns, "n"
    ).withColumn("true_type", lit(None).cast("string"))
    profiles = prediction.semantic_profiles(histograms, hints=False)
    semantic_profiles.write_semantic_profiles(profiles, _profiles_path(output, "blind"))
    return prediction.summarize_rule_changes(transitions)


def score_profiles(
    spark: SparkSession,
    manifests: str,
    output: str,
    modes: Sequence[str] = ("hinted",),
    earlier_results: str | None = None,
) -> DataFrame:
    """Evaluate the listed extracts' profiles stored under ``output``, and write the metrics to ``scores``.

    Listed extracts whose profile is missing, is unreadable or has no valid true type are written to ``unscored``.
    ``earlier_results``, a directory of ``<extract>_semantic_result.json`` files, is scored as mode ``earlier``.
    """
    profiles_by_mode = {
        mode: _read_stored_profiles(spark, output, mode) for mode in modes
    }
    if earlier_results:
        profiles_by_mode["earlier"] = semantic_profiles.read_semantic_result_files(
            spark, earlier_results
        )
    manifest_entries = materialize(
        parse_manifests(read_manifests(spark, manifests)).select("file_name")
    )
    scores, unscored = [], []
    for mode, profiles in profiles_by_mode.items():
        mode_col = lit(mode).alias("mode")
        scorable = profiles.where("is_readable").join(
            manifest_entries, "file_name", "left_semi"
        )
        scores.append(evaluation.compute_type_metrics(scorable).select(mode_col, "*"))
        unscored.append(
            evaluation.find_unscored_extracts(manifest_entries, profiles).select(
                mode_col, "*"
            )
        )
    write_csv(reduce(DataFrame.union, unscored), f"{output}/unscored")
    all_scores = materialize(reduce(DataFrame.union, scores))
    write_csv(all_scores.coalesce(1), f"{output}/scores")
    return all_scores


def check_manual_labels(
    spark: SparkSession,
    manual_labels: str,
    extracts: str,
    lexicons: Sequence[str],
    keywords: Sequence[str],
    output: str,
) -> DataFrame:
    """Compare each prediction with its JSON label document, and list unreadable documents in ``unreadable_labels``."""
    label_docs = materialize(read_manual_labels(spark, manual_labels))
    write_csv(
        label_docs.where(col("types").isNull()).select("file_name"),
        f"{output}/unreadable_labels",
    )
    histograms = prediction.histograms(
        read_extracts(spark, extracts), load_classifier(spark, lexicons, keywords)
    )
    return evaluation.check_label_agreement(label_docs, prediction.predict(histograms))


def _profiles_path(output: str, mode: str) -> str:
    return f"{output}/semantic_profiles/{mode}"


def _read_stored_profiles(spark: SparkSession, output: str, mode: str) -> DataFrame:
    return semantic_profiles.read_semantic_profiles(spark, _profiles_path(output, mode))
