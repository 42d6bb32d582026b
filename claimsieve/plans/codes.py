"""Reports on mismatches between claims and code lists, with suggested corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    trim,
)

from claimsieve.functions.values import ascii_upper
from claimsieve.operators.joins import join_lookup
from claimsieve.operators.lookups import CodeList
from claimsieve.operators.ordering import get_top_n_per_group
from claimsieve.operators.reshape import union_all
from claimsieve.operators.spelling import find_fuzzy_matches
from claimsieve.plans.standard import DIAGNOSIS_COLUMNS, code_list
from claimsieve.session import materialize
from claimsieve.sources.inputs import read_claims
from claimsieve.sources.schemas import BATCH_KEY

# Maps each code set to its code list name and the columns that the standard tests validate against it.
CODE_SETS = {
    "diagnosis": ("diagnosis_codes", DIAGNOSIS_COLUMNS[:2]),
    "service": ("service_codes", ("service_code",)),
}


def _get_code_occurrences(
    lines: DataFrame, codes: CodeList, columns: tuple[str, ...]
) -> DataFrame:
    """Return the batch key and ``code`` for every non-null code occurrence, normalized to the code list's format."""
    code = explode(array(*(codes.form(col(name)) for name in columns)))
    return lines.select(*BATCH_KEY, code.alias("code")).filter("code is not null")


def top_unknown_codes(spark: SparkSession, source: str, limit: int = 20) -> DataFrame:
    """Rank each plan's most frequent codes that are missing from the code lists, to help prioritize fixes.

    Diagnosis and service codes are ranked separately, with ties broken by ascending code. Null entries in a code
    list are ignored here.
    """
    lines = read_claims(spark, source)
    unmatched_dfs = []
    for code_set, (list_name, columns) in CODE_SETS.items():
        codes = code_list(spark, source, list_name)
        unmatched_df = join_lookup(
            _get_code_occurrences(lines, codes, columns),
            codes.codes(),
            ["code"],
            "left_anti",
        )
        unmatched_dfs.append(unmatched_df.withColumn("code_set", lit(code_set)))
    counts_df = (
        union_all(unmatched_dfs)
        .groupBy("health_plan", "code_set", "code")
        .agg(
            count("*").alias("use_count"),
            count_distinct("process_id").alias("batch_count"),
        )
    )
    ranked_df = get_top_n_per_group(
        counts_df,
        ["health_plan", "code_set"],
        [desc("use_count"), "code"],
        limit,
        "code_rank",
    )
    return ranked_df.select(
        "health_plan", "code_set", "code_rank", "code", "use_count", "batch_count"
    )


def suggest_code_corrections(spark: SparkSession, source: str) -> DataFrame:
    """Suggest a valid code within an edit distance of 1 for each unknown primary diagnosis.

    Case and padding are ignored. Ties on edit distance go to the most frequently used code.
    """
    codes = code_list(spark, source, "diagnosis_codes")
    occurrences_df = _get_code_occurrences(
        read_claims(spark, source), codes, ("primary_diag_code",)
    ).withColumn("is_listed", lit(False))
    usage_df = materialize(
        union_all([occurrences_df, codes.codes().withColumn("is_listed", lit(True))])
        .groupBy("code")
        .agg(
            count("health_plan").alias("line_count"),
            bool_or("is_listed").alias("is_listed"),
        )
    )
    valid_df = usage_df.filter("is_listed")
    unmatched_df = usage_df.filter("not is_listed").withColumn(
        "text", ascii_upper(trim("code"))
    )
    best_matches_df = (
        join_lookup(
            find_fuzzy_matches(unmatched_df, valid_df), valid_df, ["code"], stored=True
        )
        .groupBy("text")
        .agg(
            count("*").alias("candidates"),
            expr("min(struct(distance, -line_count, code)) as best"),
        )
    )
    return unmatched_df.join(best_matches_df, "text", "left").selectExpr(
        "code",
        "line_count",
        "nvl(candidates, 0) as candidate_count",
        "best.code as suggestion",
        "best.distance",
    )


def lookup_list_health(spark: SparkSession, source: str) -> DataFrame:
    """Audit the code lists: a null entry silently disables a lookup test, and an empty list fails every line.

    Returns one row per list, including counts of duplicate and unused codes.
    """
    lines = read_claims(spark, source)
    audit_dfs = []
    for list_name, columns in CODE_SETS.values():
        codes = code_list(spark, source, list_name)
        entries_df = codes.table.select(
            col(codes.column).alias("code"), lit(True).alias("entry")
        )
        code_counts_df = (
            union_all([entries_df, _get_code_occurrences(lines, codes, columns)])
            .groupBy("code")
            .agg(count("entry").alias("entries"), count("health_plan").alias("uses"))
            .filter("entries > 0")
        )
        audit_dfs.append(
            code_counts_df.agg(
                lit(list_name).alias("list_name"),
                expr("nvl(sum(entries), 0) as row_count"),
                expr("nvl(sum(entries) filter (where code is null), 0) as null_count"),
                count("code").alias("distinct_count"),
                expr("count(code) filter (where entries > 1) as repeated_count"),
                expr("count(code) filter (where uses = 0) as unused_count"),
            )
        )
    effect_sql = """case
        when row_count = 0 then 'fails_every_line'
        when null_count > 0 then 'fails_no_line'
        else 'normal'
    end"""
    return union_all(audit_dfs).withColumn("effect", expr(effect_sql))
