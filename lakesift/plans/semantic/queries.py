"""Queries that infer the semantic types of columns."""

from pyspark.sql import DataFrame, SparkSession

from lakesift.jobs import learning, semantic, vocabulary
from lakesift.operators import vectors
from lakesift.operators.lake.cells import Lake
from lakesift.operators.semantic import (
    evaluation,
    extracts,
    families,
    prediction,
    spelling,
    usage,
)
from lakesift.operators.semantic.rules import Classifier
from lakesift.sources.tables import read_table, table_path
from lakesift.workspace import new_scratch_path

# Maps each job path argument to its standard table name.
_TABLES = {
    "extracts": "column_values",
    "manifests": "column_manifests",
    "labels": "column_labels",
    "manual_labels": "manual_labels",
    "sources": "vocabulary_sources",
}


def _table_paths(data_dir: str, *arg_names: str) -> dict[str, str]:
    return {arg_name: table_path(data_dir, _TABLES[arg_name]) for arg_name in arg_names}


def _rule_paths(data_dir: str) -> dict[str, list[str]]:
    return {
        "lexicons": [table_path(data_dir, "lexicon_terms")],
        "keywords": [table_path(data_dir, "keyword_rules")],
    }


def _read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "column_values")


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "column_labels")


def _load_classifier(spark: SparkSession, data_dir: str) -> Classifier:
    return vocabulary.load_classifier(spark, **_rule_paths(data_dir))


def _build_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction.histograms(
        _read_extracts(spark, data_dir), _load_classifier(spark, data_dir)
    )


def read_column_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracts listed in the manifests, with the dataset and column parsed from each name."""
    return extracts.parse_manifests(read_table(spark, data_dir, "column_manifests"))


def read_column_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the extracts as gzip files and report the contents read back from them."""
    return semantic.export_extracts(
        spark,
        **_table_paths(data_dir, "extracts"),
        output=new_scratch_path(spark, "export")
    )


def labeling_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a manual labelling sheet with the first ten values and counts of each listed extract."""
    paths = _table_paths(data_dir, "manifests", "extracts")
    return semantic.make_labeling_sheet(
        spark, **paths, output=new_scratch_path(spark, "sheet")
    )


def attach_true_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each extract to its manual label and flag missing or conflicting labels."""
    file_names = _read_extracts(spark, data_dir).select("file_name").distinct()
    return extracts.attach_labels(file_names, _read_labels(spark, data_dir))


def merge_lexicons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all vocabularies into one lexicon with a single type per term."""
    return vocabulary.merge_lexicons(
        spark, _rule_paths(data_dir)["lexicons"], new_scratch_path(spark, "lexicon")
    )


def harvest_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest lexicon terms from the extracts whose type is known."""
    paths = _table_paths(data_dir, "sources", "extracts")
    return vocabulary.harvest_lexicon(
        spark, **paths, output=new_scratch_path(spark, "harvest")
    )


def harvested_lexicon_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how harvested terms change the classification of values in all other extracts."""
    paths = _table_paths(data_dir, "sources", "extracts") | _rule_paths(data_dir)
    return vocabulary.extend_lexicon(
        spark, **paths, output=new_scratch_path(spark, "lexicon")
    )


def bootstrap_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each extract's type by bootstrapping vocabularies from a few seed columns."""
    paths = _table_paths(data_dir, "sources", "extracts")
    return vocabulary.bootstrap_lexicon(
        spark, **paths, output=new_scratch_path(spark, "bootstrap")
    )


def mine_keyword_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the labelled extracts for keywords that predict a single semantic type."""
    paths = _table_paths(data_dir, "extracts", "labels")
    keyword_paths = _rule_paths(data_dir)["keywords"]
    return vocabulary.mine_keywords(
        spark,
        **paths,
        keywords=keyword_paths,
        output=new_scratch_path(spark, "keywords")
    )


def classify_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value's semantic type and the kind of rule that assigned it."""
    classified = _load_classifier(spark, data_dir).classify(
        _read_extracts(spark, data_dir)
    )
    return classified.select("file_name", "line_no", "semantic_type", "rule_kind")


def pattern_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each extract's matches per pattern and the values that match multiple patterns."""
    return usage.count_pattern_hits(_read_extracts(spark, data_dir))


def lexicon_term_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much data each lexicon term matches."""
    return usage.compute_term_usage(
        _read_extracts(spark, data_dir), read_table(spark, data_dir, "lexicon_terms")
    )


def keyword_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much data each keyword rule matches and how much of it is classified as another type."""
    return usage.compute_keyword_usage(
        _read_extracts(spark, data_dir), _load_classifier(spark, data_dir)
    )


def unmatched_value_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most widespread values that match no rule, for each true type."""
    return usage.find_top_unmatched_values(
        _read_extracts(spark, data_dir),
        _read_labels(spark, data_dir),
        _load_classifier(spark, data_dir),
    )


def predict_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each extract's type from its values alone, with supporting evidence and the runner-up type."""
    return prediction.predict(_build_histograms(spark, data_dir))


def name_hinted_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each extract's type using its column name as a hint."""
    return prediction.predict_with_name_hints(_build_histograms(spark, data_dir))


def lake_semantic_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each column's semantic type directly from the lake files."""
    lake = Lake(read_table(spark, data_dir, "lake_lines"))
    return prediction.predict_lake_columns(lake, _load_classifier(spark, data_dir))


def sampled_semantic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each extract's type distribution from a sample of at most 500 rows."""
    return prediction.estimate_type_shares(
        _read_extracts(spark, data_dir), _load_classifier(spark, data_dir)
    )


def semantic_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each listed extract's histogram, true type and prediction, using labels as hints."""
    paths = _table_paths(data_dir, "manifests", "extracts", "labels") | _rule_paths(
        data_dir
    )
    return semantic.profile_columns(
        spark, **paths, output=new_scratch_path(spark, "semantic")
    )


def semantic_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-type precision and recall of the stored predictions, with and without hints."""
    paths = _table_paths(data_dir, "manifests", "extracts", "labels") | _rule_paths(
        data_dir
    )
    output_path = new_scratch_path(spark, "semantic")
    modes = list(semantic.MODES)
    semantic.profile_columns(spark, **paths, output=output_path, modes=modes)
    return semantic.score_profiles(spark, paths["manifests"], output_path, modes)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of the rule-based type predictions."""
    labelled = extracts.with_true_type(
        predict_column_types(spark, data_dir), _read_labels(spark, data_dir)
    )
    return evaluation.build_confusion_matrix(labelled)


def manual_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each prediction is among the types in the extract's label document."""
    paths = _table_paths(data_dir, "manual_labels", "extracts") | _rule_paths(data_dir)
    return semantic.check_manual_labels(
        spark, **paths, output=new_scratch_path(spark, "labels")
    )


def fuzzy_lexicon_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest lexicon term within an edit distance of two for each unmatched value."""
    return spelling.find_fuzzy_matches(
        _read_extracts(spark, data_dir), _load_classifier(spark, data_dir)
    )


def fuzzy_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each extract's type with and without fuzzy matching."""
    return spelling.predict_with_fuzzy_matches(
        _read_extracts(spark, data_dir), _load_classifier(spark, data_dir)
    )


def spelling_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spelling variants within each extract and choose a canonical spelling per group."""
    return spelling.group_spelling_variants(_read_extracts(spark, data_dir))


def column_type_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three vocabularies for each extract by trigram cosine similarity."""
    return spelling.rank_types_by_trigrams(
        _read_extracts(spark, data_dir), read_table(spark, data_dir, "lexicon_terms")
    )


def nearest_vectors_by_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest class prototypes for each vector."""
    valid_vectors = vectors.filter_valid_vectors(
        read_table(spark, data_dir, "embeddings")
    )
    return vectors.find_nearest_prototypes(
        valid_vectors, vectors.compute_class_prototypes(valid_vectors)
    )


def column_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group extracts that are versions of the same column into families."""
    return families.column_families(_read_extracts(spark, data_dir))


def family_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate each family's label to its extracts and flag conflicting manual labels."""
    return families.family_labels(
        column_families(spark, data_dir), _read_labels(spark, data_dir)
    )


def approx_similar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of extracts whose values largely overlap."""
    return families.find_similar_columns(_read_extracts(spark, data_dir))


def discover_new_semantic_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose types for the extracts that the rules classify as ``other``, with samples and a draft rule."""
    paths = _table_paths(data_dir, "extracts") | _rule_paths(data_dir)
    return vocabulary.discover_types(
        spark, **paths, output=new_scratch_path(spark, "discovery")
    )


def learned_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each extract's type with a model trained on the manual labels."""
    paths = _table_paths(data_dir, "extracts", "labels") | _rule_paths(data_dir)
    return learning.learn_column_types(
        spark, **paths, output=new_scratch_path(spark, "model")
    )


def learned_multi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a multi-label model's score and prediction for each (labelled extract, semantic type) pair."""
    paths = _table_paths(data_dir, "extracts", "manual_labels") | _rule_paths(data_dir)
    return learning.learn_multi_labels(
        spark, **paths, output=new_scratch_path(spark, "model")
    )


def learned_value_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each value as a person, business, address or street with a trained model."""
    paths = _table_paths(data_dir, "extracts", "labels")
    return learning.learn_value_types(
        spark, **paths, output=new_scratch_path(spark, "model")
    )
