"""Row predicates shared by the reports.

Each returns a Column. They compare bare columns with literals wherever a
time bound is involved, so the bound reaches the Parquet scan as a pushed
filter. NULL handling follows SQL three-valued logic; where a report means
"absent counts as false" it says so with ``coalesce``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from markflow import config


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def newer_than(time_col: str | Column, now: int, seconds: int) -> Column:
    """now - t < seconds, written as t > now - seconds (pushable)."""
    return _col(time_col) > F.lit(now - seconds)


def older_than(time_col: str | Column, now: int, seconds: int) -> Column:
    """now - t > seconds, exact seconds (pushable)."""
    return _col(time_col) < F.lit(now - seconds)


def is_real_user(
    userid: str | Column = "userid",
    firstname: str | Column = "firstname",
    exclude_ids: Iterable[int] = config.EXCLUDED_USER_IDS,
) -> Column:
    """Not an admin/demo/test account: id not listed, first name not starting
    with a demo or test prefix (case ignored)."""
    first = F.lower(_col(firstname))
    cond = ~first.startswith(config.EXCLUDED_NAME_PREFIXES[0])
    for prefix in config.EXCLUDED_NAME_PREFIXES[1:]:
        cond = cond & ~first.startswith(prefix)
    ids = list(exclude_ids)
    if ids:
        cond = cond & ~_col(userid).isin(ids)
    return cond


def not_demo_name(firstname: str | Column = "firstname") -> Column:
    return is_real_user(F.lit(0), firstname, exclude_ids=())


def is_written(behaviour: str | Column = "preferredbehaviour") -> Column:
    return _col(behaviour) == F.lit(config.WRITTEN_BEHAVIOUR)


def not_passed(finalgrade: str | Column = "finalgrade") -> Column:
    """Failing or ungraded."""
    g = _col(finalgrade)
    return g.isNull() | (g < config.FULL_GRADE)


def failing(finalgrade: str | Column = "finalgrade") -> Column:
    """Graded below full marks; a null grade is not failing."""
    return _col(finalgrade) < config.FULL_GRADE


def not_complete(state: str | Column = "completionstate") -> Column:
    """No completion row, or a state other than complete (1) or passed (2)."""
    s = _col(state)
    return s.isNull() | ~s.isin(1, 2)


def no_completion(state: str | Column = "completionstate") -> Column:
    return _col(state).isNull()


def no_override(allowance: str | Column = "allowance") -> Column:
    return _col(allowance).isNull()


def allowance_used(allowance: str | Column = "allowance", attempt: str | Column = "attempt") -> Column:
    """No override, or an allowance no greater than the attempt number."""
    a = _col(allowance)
    return a.isNull() | (a <= _col(attempt))


def on_hold(feedback: str | Column = "feedback") -> Column:
    """Grade feedback carries the on-hold marker (any case); null is not held."""
    return F.coalesce(F.lower(_col(feedback)).contains("on hold"), F.lit(False))


def in_category_tree(path: str | Column, root_id: int) -> Column:
    """The category path holds ``root_id`` as a whole segment (1 is not 11)."""
    return F.array_contains(F.split(_col(path), "/"), str(root_id))


def search_text(term: str | None, *cols: str | Column) -> Column:
    """Substring search over space-joined columns, case ignored. A missing or
    empty term keeps everything."""
    if not term:
        return F.lit(True)
    joined = F.lower(F.concat_ws(" ", *[_col(c) for c in cols]))
    return joined.contains(term.lower())


def name_matches(c: str | Column, allow: Iterable[str] = (), deny: Iterable[str] = ()) -> Column:
    """Allow and deny lists of LIKE patterns, case ignored. NULL fails both."""
    v = _col(c)
    allow, deny = list(allow), list(deny)
    cond = v.isNotNull()
    if allow:
        any_allowed = F.lit(False)
        for p in allow:
            any_allowed = any_allowed | v.ilike(p)
        cond = cond & any_allowed
    for p in deny:
        cond = cond & ~v.ilike(p)
    return cond
