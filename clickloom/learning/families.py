"""Cluster relations into families that hold the same event type under translated or misspelled names.

Each relation is encoded as a unit vector of features from its name, populated columns and page paths. Shared traits,
such as a common word or names one edit apart, act as blocking keys that define candidate families. A member's mean
cosine similarity to the others is computed from the sum of the family's vectors, which avoids pairwise comparisons.
"""

from pyspark.sql import DataFrame

from clickloom.functions.expressions import to_aliased_columns
from clickloom.functions.text import SOURCE
from clickloom.operators.rename_rules import match_rules
from clickloom.sinks.scratch import Scratch, materialize

# Weight of each feature group in the similarity between two relations.
FEATURE_GROUP_WEIGHTS = {"name": 0.6, "columns": 0.3, "pages": 0.1}

_NAME = "substring(source_relation, instr(source_relation, '.') + 1)"
_WORDS = rf"regexp_extract_all({_NAME}, r'[\p{{L}}\p{{N}}]+', 0)"


def cluster_relations(
    base_df: DataFrame,
    profile_df: DataFrame,
    min_cohesion: float = 0.6,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Assign each base relation to a family, named after its largest member, and suggest a LIKE pattern for it.

    A relation is assigned to the largest qualifying candidate family, or to a singleton family if none qualifies.
    Families with the same pattern are merged, since no rule could distinguish them. Each pattern is then evaluated as
    a rule, and `outsiders` lists the relations from other families that it would also match.

    Args:
        profile_df: The `column_profile` of the raw tables.
        min_cohesion: Minimum mean similarity among the members of a family.
        min_similarity: Minimum mean similarity between a relation and the other members.
    """
    with Scratch(base_df.sparkSession) as scratch:
        page_counts = scratch.save(
            base_df.groupBy("source_relation", "page_urlpath").agg(
                *to_aliased_columns(rows="count(*)")
            )
        )
        relations = scratch.save(_build_relation_features(page_counts, profile_df))
        memberships = (
            _compute_similarity_and_cohesion(
                _find_shared_traits(relations),
                _build_feature_vectors(relations, page_counts),
            )
            .filter(f"cohesion >= {min_cohesion} AND similarity >= {min_similarity}")
            .groupBy("source_relation")
            .agg(
                *to_aliased_columns(
                    best="max(struct(members, cohesion, trait, similarity))"
                )
            )
        )
        families = scratch.save(
            _summarize_families(relations.join(memberships, "source_relation", "left"))
        )
        joined_df = families.join(_find_external_matches(families), "family", "left")
        return materialize(
            joined_df.selectExpr(
                *families.columns, "coalesce(outsiders, array()) AS outsiders"
            )
        )


def _summarize_families(members: DataFrame) -> DataFrame:
    candidate_window = "OVER (PARTITION BY coalesce(best.trait, source_relation))"
    family_window = (
        "OVER (PARTITION BY coalesce(suggested_pattern, best.trait, source_relation))"
    )
    pattern = (
        f"concat(if(one_source, {SOURCE}, '%'), '.', {_build_like_pattern('names')})"
    )
    return (
        members.selectExpr(
            "*",
            f"min({SOURCE}) {candidate_window} = max({SOURCE}) {candidate_window} AS one_source",
            f"sort_array(collect_set({_NAME}) {candidate_window}) AS names",
        )
        .selectExpr("*", f"{pattern} AS suggested_pattern")
        .selectExpr(
            "source_relation",
            "base_rows",
            f"min_by(source_relation, struct(-base_rows, source_relation)) {family_window} AS family",
            f"count(*) {family_window} AS family_size",
            f"if(count(*) {family_window} > 1, best.similarity, NULL) AS similarity",
            "suggested_pattern",
        )
    )


def _find_external_matches(families: DataFrame) -> DataFrame:
    rules = families.selectExpr(
        "family", "suggested_pattern AS source_pattern", "'LIKE' AS pattern_type"
    ).distinct()
    matched_df = match_rules(
        families.selectExpr("source_relation", "family AS own_family"), rules
    )
    sorted_relations = "sort_array(collect_list(source_relation))"
    return (
        matched_df.filter("family != own_family")
        .groupBy("family")
        .agg(*to_aliased_columns(outsiders=sorted_relations))
    )


def _build_relation_features(
    page_counts: DataFrame, profile_df: DataFrame
) -> DataFrame:
    """Return one row per relation with its row count and a `(feature, amount)` array of column fill rates."""
    fill_rate = "struct(column_name AS feature, filled_rows / relation_rows AS amount)"
    columns_df = profile_df.groupBy("source_relation").agg(
        *to_aliased_columns(columns=f"sort_array(collect_list({fill_rate}))")
    )
    return (
        page_counts.groupBy("source_relation")
        .agg(*to_aliased_columns(base_rows="sum(rows)"))
        .join(columns_df, "source_relation")
    )


def _build_feature_vectors(relations: DataFrame, page_counts: DataFrame) -> DataFrame:
    """Return `(source_relation, aspect, feature, weight)` rows, using IDF to down-weight common features."""
    padded_name = f"concat('_', {_NAME}, '_')"
    trigrams = f"array_distinct(transform(sequence(1, length({_NAME})), start -> substring({padded_name}, start, 3)))"
    features = (
        relations.selectExpr(
            "source_relation",
            "'name' AS aspect",
            f"explode({trigrams}) AS feature",
            "1D AS amount",
        )
        .union(relations.selectExpr("source_relation", "'columns'", "inline(columns)"))
        .union(
            _count_by_page_and_section(page_counts).selectExpr(
                "source_relation", "'pages'", "path", "sqrt(rows)"
            )
        )
    )
    group_weight = f"map({', '.join(f'{group!r}, {weight}D' for group, weight in FEATURE_GROUP_WEIGHTS.items())})[aspect]"
    idf_weight = f"sqrt(ln(1 + {relations.count()} / count(*) OVER (PARTITION BY aspect, feature)))"
    weighted_df = features.selectExpr(
        "* EXCEPT (amount)", f"amount * {idf_weight} AS amount"
    )
    norms = weighted_df.groupBy("source_relation", "aspect").agg(
        *to_aliased_columns(length="sqrt(sum(amount * amount))")
    )
    return weighted_df.join(norms, ["source_relation", "aspect"]).selectExpr(
        "source_relation",
        "aspect",
        "feature",
        f"sqrt({group_weight}) * amount / length AS weight",
    )


def _count_by_page_and_section(page_counts: DataFrame) -> DataFrame:
    """Sum each relation's `rows` by full `path` and by every parent section (path prefix).

    Small relations rarely share exact pages, but they do share sections.
    """
    depths = "sequence(1, coalesce(regexp_count(page_urlpath, '/'), 0) + 1)"
    exploded_df = page_counts.selectExpr("*", f"explode({depths}) AS depth")
    by_path = exploded_df.groupBy(
        "source_relation",
        *to_aliased_columns(path="substring_index(page_urlpath, '/', depth)"),
    )
    return by_path.agg(*to_aliased_columns(rows="sum(rows)"))


def _find_shared_traits(relations: DataFrame) -> DataFrame:
    """Return `(source_relation, trait, members)` rows for traits shared by at least two relations."""
    words = f"transform({_WORDS}, word -> concat('word:', word))"
    bigrams = f"transform({_WORDS}, (word, place) -> concat('words:', word, ' ', get({_WORDS}, place + 1)))"
    # Names one edit apart match after deleting at most one character from each.
    deletion_variants = f"transform(sequence(1, length({_NAME}) + 1), place -> concat('name:', overlay({_NAME}, '', place, 1)))"
    column_signature = "array(concat('columns:', xxhash64(filter(columns, column -> column.amount >= 0.5).feature)))"
    traits = f"array_distinct(array_compact(concat({words}, {bigrams}, {deletion_variants}, {column_signature})))"
    return (
        relations.selectExpr("source_relation", f"explode({traits}) AS trait")
        .selectExpr("*", "count(*) OVER (PARTITION BY trait) AS members")
        .filter("members > 1")
    )


def _compute_similarity_and_cohesion(
    traits: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Compute each relation's mean `similarity` to others sharing a trait, and the trait's average as `cohesion`."""
    other_weights_sum = (
        "sum(weight) OVER (PARTITION BY trait, aspect, feature) - weight"
    )
    return (
        traits.join(vectors, "source_relation")
        .selectExpr("*", f"{other_weights_sum} AS others")
        .groupBy("source_relation", "trait", "members")
        .agg(
            *to_aliased_columns(
                similarity="round(sum(weight * others) / (members - 1), 6)"
            )
        )
        .selectExpr(
            "*", "round(avg(similarity) OVER (PARTITION BY trait), 6) AS cohesion"
        )
    )


def _build_like_pattern(names_col: str) -> str:
    """Build SQL for a LIKE pattern from the names' common prefix and suffix, falling back to a shared word."""
    first_name = f"{names_col}[0]"

    def common_affix_length(side: str) -> str:
        is_shared = (
            f"forall({names_col}, name -> {side}(name, n) = {side}({first_name}, n))"
        )
        return f"size(filter(sequence(1, length({first_name})), n -> {is_shared}))"

    prefix_len = common_affix_length("left")
    suffix_len = f"least({common_affix_length('right')}, array_min(transform({names_col}, name -> length(name))) - {prefix_len})"
    pattern = f"concat(left({first_name}, {prefix_len}), '%', right({first_name}, {suffix_len}))"
    words = rf"regexp_extract_all({first_name}, r'[\p{{L}}\p{{N}}]+', 0)"
    shared_words = (
        f"filter({words}, word -> forall({names_col}, name -> contains(name, word)))"
    )
    longest_word = f"array_max(transform({shared_words}, word -> struct(length(word), word AS word))).word"
    return f"if(size({names_col}) = 1, {first_name}, coalesce(nullif({pattern}, '%'), concat('%', {longest_word}, '%')))"
