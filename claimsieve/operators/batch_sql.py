"""Run SQL written for a single batch across many batches in one query plan.

The SQL is rewritten as a subquery correlated with the batch list, which Spark decorrelates into joins and aggregations
on the batch keys. Spark supports only one level of correlation, so each ``{lines}`` reference exposes its keys under
unique aliases, and a nested reference is correlated with the keys of the enclosing one.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, when

from claimsieve.operators.reshape import union_all
from claimsieve.session import materialize

logger = logging.getLogger(__name__)

# Table placeholder for the current batch's lines.
PLACEHOLDER = "{lines}"

# Matches literals and comments (which are skipped), parentheses, and tokens that start the next clause.
_SQL_TOKEN_PATTERN = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/|(?P<open>\()|(?P<close>\))"""
    r"|(?P<next>,|(?<![\w.])(?:where|group|having|order|limit|window|union|intersect|except|lateral"
    r"|join|inner|cross|full|semi|anti|natural|(?:left|right)(?!\s*\())\b)",
    re.IGNORECASE | re.DOTALL,
)
_ALIAS = r"(?:\s+(?:as\s+)?(?P<alias>\w+)\b)??\s*"
_JOIN_CONDITION = re.compile(rf"{_ALIAS}(?:on\b|(?P<using>using\s*\())", re.IGNORECASE)
_PLAIN_SELECT = re.compile(
    rf"\bselect\b(?P<list>(?:(?!\bselect\b).)*?)\bfrom\s+{re.escape(PLACEHOLDER)}{_ALIAS}"
    r"(?:(?P<where>where\b)|group\b|\)|$)",
    re.IGNORECASE | re.DOTALL,
)
# Matches constructs that may skip evaluating an expression for some rows, or make other text look like an expression.
_GUARD = re.compile(
    r"\b(?:case|if\w*|coalesce|nvl2?|decode|and|or|filter|try_\w+)\b|--|/\*|->",
    re.IGNORECASE,
)
_JOINED_QUERY = re.compile(
    r"\b(?:(?:left\s+)?(?P<filters>anti|semi)|left(?:\s+outer)?)\s+join\s*\((?=\s*select\b)",
    re.IGNORECASE,
)

# An edit to the SQL text: (start, end, replacement).
_Edit = tuple[int, int, str]


@dataclass(frozen=True)
class BatchSql:
    """A per-batch query on ``{lines}``. It may also reference ``tables``, which are not filtered by batch."""

    sql: str
    lines: DataFrame
    keys: Sequence[str]
    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def with_row_count(self, batches_df: DataFrame, count_col: str) -> DataFrame:
        """Given one row per batch, add the number of rows the query returns when run on that batch's lines only."""
        # Analyze the original query on all lines first, so invalid SQL is not mistaken for a failed rewrite.
        self._run(self.sql)
        if not self.keys:
            return self._run(
                f"SELECT *, (SELECT count(*) FROM ({self.sql}\n)) AS {count_col} FROM _batches",
                batches_df,
            )
        edits = self._tie_reads(batches_df.select(*self.keys))
        if edits is not None:
            return self._correlated(edits, batches_df, count_col)
        logger.warning(
            "Spark cannot run this SQL on all batches at once, so it runs batch by batch: %s",
            self.sql,
        )
        return batches_df.join(
            self._batch_by_batch(count_col), list(self.keys), "left"
        ).fillna(0, [count_col])

    def line_expressions(self) -> Iterator[tuple[DataFrame, Column]]:
        """Yield the WHERE predicates and unguarded SELECT-list function calls applied directly to ``{lines}``."""
        for select in _PLAIN_SELECT.finditer(self.sql):
            lines_df, condition = self.lines.alias(select["alias"] or "lines"), "true"
            if select["where"]:
                condition = self.sql[
                    select.end() : _find_clause_end(self.sql, select.end())
                ]
                if re.search(r"\bselect\b", condition, re.IGNORECASE):
                    continue
                yield lines_df, expr(condition)
            select_list = "" if _GUARD.search(select["list"]) else select["list"]
            calls = {
                select_list[
                    call.start() : _find_clause_end(select_list, call.end(), ["close"])
                    + 1
                ]
                for call in re.finditer(r"\w+\s*\(", select_list)
            }
            yield from (
                (lines_df, when(expr(condition), expr(call))) for call in sorted(calls)
            )

    def _tie_reads(self, batches_df: DataFrame) -> list[_Edit] | None:
        """Correlate each ``{lines}`` reference with the batch list (id 0) or an already correlated reference.

        Spark determines which keys are in scope, so use the first rewrite it can plan. Return the edits, or ``None``
        if a reference cannot be correlated.
        """
        refs = dict(enumerate(re.finditer(re.escape(PLACEHOLDER), self.sql), 1))
        edits = {
            ref_id: [(*ref.span(), self._read(ref_id))] for ref_id, ref in refs.items()
        }
        correlated_ids = [0]
        while len(correlated_ids) <= len(refs):
            candidates = (
                (ref_id, edits | {ref_id: rewrite})
                for ref_id, ref in refs.items()
                if ref_id not in correlated_ids
                for outer_id in correlated_ids
                for rewrite in self._ways_to_tie(ref, ref_id, outer_id)
            )
            ref_id, edits = next(
                (
                    candidate
                    for candidate in candidates
                    if self._can_plan(candidate[1], batches_df)
                ),
                (None, None),
            )
            if ref_id is None:
                return None
            correlated_ids.append(ref_id)
        return sum(edits.values(), [])

    def _ways_to_tie(
        self, ref: re.Match, ref_id: int, outer_id: int
    ) -> Iterator[list[_Edit]]:
        def build_filter_edit(key_template: str = "{}") -> _Edit:
            same_batch = " AND ".join(
                f"{key} = {key_template.format(f'_{outer_id}_{key}')}"
                for key in self.keys
            )
            return *ref.span(), self._read(ref_id, same_batch)

        yield [build_filter_edit()]
        # In a HAVING clause, only an aggregate of the keys is in scope.
        if outer_id and re.search(
            r"\bhaving\b", self.sql[: ref.start()], re.IGNORECASE
        ):
            yield [build_filter_edit("max({})")]

        # The right side of a left or anti join cannot be correlated, so add the batch keys to the join condition.
        if outer_id and (join := _JOIN_CONDITION.match(self.sql, ref.end())):
            start = join.end()
            end = _find_clause_end(self.sql, join.end())
            if join["using"]:
                join_keys = "".join(f"_{outer_id}_{key}, " for key in self.keys)
                yield [(*ref.span(), self._read(outer_id)), (start, start, join_keys)]
            else:
                key_condition = "".join(
                    f" _{ref_id}_{key} = _{outer_id}_{key} AND" for key in self.keys
                )
                yield [
                    (*ref.span(), self._read(ref_id)),
                    (start, start, f"{key_condition} ("),
                    (end, end, "\n) "),
                ]

        # A subquery on the right side can be made lateral. An anti or semi join then becomes a match count filter.
        for join in _JOINED_QUERY.finditer(self.sql, 0, ref.start()):
            subquery_end = _find_clause_end(self.sql, join.end(), ["close"])
            on_clause = _JOIN_CONDITION.match(self.sql, subquery_end + 1)
            if subquery_end < ref.end() or not on_clause or on_clause["using"]:
                continue
            if not join["filters"]:
                yield [build_filter_edit(), (*join.span(), "LEFT JOIN LATERAL (")]
                continue
            count_col = f"_matches_{subquery_end}"
            end = _find_clause_end(self.sql, on_clause.end())
            opening_edit = (
                *join.span(),
                f"JOIN LATERAL (SELECT count(*) AS {count_col} FROM (",
            )
            closing_edit = (
                end,
                end,
                f"\n) ON {count_col} {'=' if join['filters'].lower() == 'anti' else '>'} 0 ",
            )
            yield [
                build_filter_edit(),
                opening_edit,
                (on_clause.end() - len("ON"), on_clause.end(), "WHERE"),
                closing_edit,
            ]

    def _read(
        self, ref_id: int, condition: str = "true", table: str = PLACEHOLDER
    ) -> str:
        key_aliases = ", ".join(f"{key} AS _{ref_id}_{key}" for key in self.keys)
        return f"(SELECT *, {key_aliases} FROM {table} WHERE {condition})"

    def _can_plan(
        self, edits: Mapping[int, list[_Edit]], batches_df: DataFrame
    ) -> bool:
        try:
            # Listing the input files makes Spark optimize the plan without running it.
            self._correlated(
                sum(edits.values(), []), batches_df, "row_count"
            ).inputFiles()
        except (PySparkException, Py4JJavaError):
            return False
        return True

    def _correlated(
        self, edits: Sequence[_Edit], batches_df: DataFrame, count_col: str
    ) -> DataFrame:
        sql = self.sql
        for start, end, replacement in sorted(set(edits), reverse=True):
            sql = sql[:start] + replacement + sql[end:]
        # GROUP BY stops Spark from rescanning the batch list to produce zero counts for batches with no result rows.
        count_sql = f"SELECT count(*) AS {count_col} FROM ({sql}\n) GROUP BY true"
        joined_df = self._run(
            f"SELECT * FROM {self._read(0, table='_batches')} LEFT JOIN LATERAL ({count_sql})",
            batches_df,
        )
        return joined_df.select(*batches_df.columns, count_col).fillna(0, [count_col])

    def _batch_by_batch(self, count_col: str) -> DataFrame:
        """Fall back to one query per batch. Lines are materialized once, sorted by batch key to enable data skipping."""
        materialized_df = materialize(
            self.lines.hint("rebalance", *self.keys).sortWithinPartitions(*self.keys)
        )

        def count_rows(batch: Mapping[str, object]) -> DataFrame:
            batch_lines_df = materialized_df
            for key, value in batch.items():
                batch_lines_df = batch_lines_df.filter(col(key) == value)
            result_df = BatchSql(self.sql, batch_lines_df, (), self.tables)._run(
                self.sql
            )
            return result_df.agg(
                *(lit(value).alias(key) for key, value in batch.items()),
                count("*").alias(count_col),
            )

        batches = materialized_df.select(*self.keys).distinct().toLocalIterator()
        count_dfs = [
            materialized_df.selectExpr(*self.keys, f"0L as {count_col}").limit(0)
        ]
        while chunk := list(islice(batches, 50)):
            count_dfs.append(
                materialize(union_all(count_rows(batch.asDict()) for batch in chunk))
            )
        return union_all(count_dfs)

    def _run(self, sql: str, batches_df: DataFrame | None = None) -> DataFrame:
        tables = (
            dict(self.tables)
            if batches_df is None
            else {**self.tables, "_batches": batches_df}
        )
        # Escape all other braces (e.g. in a regex) so the formatting that binds the tables preserves them.
        sql = PLACEHOLDER.join(
            fragment.replace("{", "{{").replace("}", "}}")
            for fragment in sql.split(PLACEHOLDER)
        )
        if tables:
            sql = f"WITH {', '.join(f'{name} AS (TABLE {{{name}}})' for name in tables)} SELECT * FROM ({sql}\n)"
        return self.lines.sparkSession.sql(sql, lines=self.lines, **tables)


def _find_clause_end(
    sql: str, start: int, terminators: Sequence[str] = ("close", "next")
) -> int:
    """Return the end index of the clause at ``start``: its closing parenthesis, the next clause or the end of the SQL."""
    depth = 0
    for token in _SQL_TOKEN_PATTERN.finditer(sql, start):
        if depth == 0 and token.lastgroup in terminators:
            return token.start()
        depth += {"open": 1, "close": -1}.get(token.lastgroup, 0)
    return len(sql)
