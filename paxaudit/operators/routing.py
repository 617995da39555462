"""Questionnaire routing: mark questions that were not put to a respondent.

Rules come from the questionnaire table (``branch``, ``gate``, ``parent``) as data. Where a
question was not put, its answer becomes the ``Not applicable`` sentinel, even over a real
answer; elsewhere values stay, NULLs included. Follow-ups are gated by their parent's value
*after* the parent's own routing, so rules are applied level by level (parents first), each
level one projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import NOT_APPLICABLE, parse_number, strip_ws


@dataclass(frozen=True)
class QuestionRule:
    """Routing of one question: the branch it belongs to, an answer gate and a parent rating."""

    name: str
    branch: str | None = None
    gate: str | None = None
    parent: str | None = None


@dataclass(frozen=True)
class RoutingSpec:
    """Column names and answer values the built-in gates compare against."""

    process: str = "process"
    connection: str = "connection"
    disability: str = "has_disability"
    parking: str = "used_parking"
    boarding: str = "embarque"
    local_origin: str = "embarcado no aeroporto"
    connecting: str = "em conexão"
    no_disability: tuple[str, ...] = ("", "nenhuma", "nan", "none")
    parking_yes: str = "sim"
    parent_values: tuple[float, ...] = (1.0, 2.0, 3.0)
    extra_gates: Mapping[str, Column] = field(default_factory=dict)


def rules_from_questionnaire(questionnaire: DataFrame) -> list[QuestionRule]:
    """Read routing rules from the (small, fixed) questionnaire table."""
    rows = questionnaire.select("name", "branch", "gate", "parent").collect()
    return [QuestionRule(r["name"], r["branch"], r["gate"], r["parent"]) for r in rows]


def _key(c: str) -> Column:
    return F.col(f"__key_{c}")


def _helper_keys(spec: RoutingSpec, columns: set[str]) -> list[str]:
    return [c for c in (spec.process, spec.connection, spec.disability, spec.parking) if c in columns]


def _gate(spec: RoutingSpec, gate: str, columns: set[str]) -> Column:
    if gate in spec.extra_gates:
        return spec.extra_gates[gate]

    def key(c: str) -> Column:
        return _key(c) if c in columns else F.lit(None).cast("string")

    boarding = key(spec.process) == spec.boarding
    if gate == "local_origin":
        return boarding & (key(spec.connection) == spec.local_origin)
    if gate == "connecting":
        return boarding & (key(spec.connection) == spec.connecting)
    if gate == "disability":
        if spec.disability not in columns:
            return F.lit(False)
        return F.col(spec.disability).isNotNull() & ~key(spec.disability).isin(*spec.no_disability)
    if gate == "parking":
        return boarding & (key(spec.parking) == spec.parking_yes)
    raise ValueError(f"unknown routing gate {gate!r}")


def apply_routing(df: DataFrame, rules: Sequence[QuestionRule], spec: RoutingSpec | None = None) -> DataFrame:
    """Write ``Not applicable`` wherever a question's rules do not all hold (NULL fails).

    A follow-up is put only when its parent was put *and* the parent's answer is one of the
    gating ratings, so each question's condition is expanded over its chain of parents and
    the whole routing is a single projection over the input columns.
    """
    spec = spec or RoutingSpec()
    columns = set(df.columns)
    by_name = {r.name: r for r in rules if r.name in columns}
    memo: dict[str, Column] = {}

    def put(name: str, seen: tuple[str, ...] = ()) -> Column:
        if name in memo:
            return memo[name]
        r = by_name.get(name)
        if r is None or name in seen:
            return F.lit(True)
        conds = []
        if r.branch:
            conds.append(
                (_key(spec.process) == r.branch.strip().lower()) if spec.process in columns else F.lit(False)
            )
        if r.gate:
            conds.append(_gate(spec, r.gate, columns))
        if r.parent:
            if r.parent in columns:
                conds.append(put(r.parent, seen + (name,)) & F.col(f"__num_{r.parent}").isin(*spec.parent_values))
            else:
                conds.append(F.lit(False))
        cond = F.lit(True)
        for c in conds:
            cond = cond & c
        memo[name] = F.coalesce(cond, F.lit(False))
        return memo[name]

    routed = {r.name for r in by_name.values() if r.branch or r.gate or r.parent}
    # Shared inputs of many conditions are computed once, in a projection of their own.
    parents = sorted({r.parent for r in by_name.values() if r.parent and r.parent in columns})
    helpers = {f"__key_{c}": F.lower(strip_ws(F.col(c))) for c in _helper_keys(spec, columns)}
    helpers.update({f"__num_{p}": parse_number(p) for p in parents})
    staged = df.withColumns(helpers)
    return staged.select(
        *[
            F.when(put(c), F.col(c)).otherwise(F.lit(NOT_APPLICABLE)).alias(c) if c in routed else F.col(c)
            for c in df.columns
        ]
    )
