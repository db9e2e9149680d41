"""Supervisor reconciliation from the CRM people feed.

For every known learner whose latest record lists at least one agent, the
holders of the supervisor role on the learner are made equal to the listed
agents that resolve to users (of any agent type). A set difference labels
each (learner, holder) pair add, remove or keep; an empty agent list changes
nothing, and a list of only unknown agents removes everyone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markflow import config
from markflow.operators.relational import assign_new_ids, diff_sets, latest_per_key, newer_than
from markflow.sources.feeds import parse_people
from markflow.sources.sinks import apply_changes

ROLE_COLUMNS = (
    "id", "roleid", "role", "contextid", "contextlevel", "instanceid", "userid",
    "timemodified", "modifierid",
)


def _by_external_id(users: DataFrame, name: str) -> DataFrame:
    return (
        users.where(
            (F.col("deleted") == 0) & F.col("idnumber").isNotNull() & (F.col("idnumber") != "")
        )
        .groupBy(F.col("idnumber").alias("_ext"))
        .agg(F.min("id").alias(name))
    )


def latest_valid_people(feed: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """The last valid record per person, unless ``applied`` (the last ``seq``
    of each ``id`` in earlier batches) has a later one."""
    parsed = parse_people(feed).where(F.col("valid")).dropDuplicates(["seq"])
    return newer_than(latest_per_key(parsed, ["id"], "seq"), applied, ["id"], "seq")


def reconcile_supervisors(latest: DataFrame, users: DataFrame, roles: DataFrame) -> DataFrame:
    """(learner_id, holder_id, op) for learners in scope."""
    scope = (
        latest.where(F.size("agents") > 0)
        .join(_by_external_id(users, "learner_id"), F.col("id") == F.col("_ext"))
        .select("learner_id", "agents")
    )
    desired = (
        scope.select("learner_id", F.explode("agents").alias("agent"))
        .join(_by_external_id(users, "holder_id"), F.col("agent.id") == F.col("_ext"))
        .select("learner_id", "holder_id")
    )
    current = (
        roles.where((F.lower("role") == "supervisor") & (F.col("contextlevel") == config.CONTEXT_USER))
        .select(F.col("instanceid").alias("learner_id"), F.col("userid").alias("holder_id"))
        .join(scope.select("learner_id"), "learner_id", "left_semi")
    )
    return diff_sets(desired, current, ["learner_id", "holder_id"])


def role_changes(roles: DataFrame, ops: DataFrame, now: int, supervisor_roleid: int | None = None) -> DataFrame:
    """The sync as changed rows of the role table: removed pairs deleted, added
    pairs inserted with new ids above the current maximum."""
    removed = ops.where(F.col("op") == "remove").select(
        F.col("learner_id").alias("instanceid"), F.col("holder_id").alias("userid")
    )
    supervisors = roles.where((F.lower("role") == "supervisor") & (F.col("contextlevel") == config.CONTEXT_USER))
    deleted = supervisors.join(removed, ["instanceid", "userid"], "left_semi").withColumn("op", F.lit("delete"))
    sup = roles.where(F.lower("role") == "supervisor").agg(
        F.min("roleid").alias("r"), F.max("id").alias("m")
    ).first()
    max_id, max_context = (x or 0 for x in roles.agg(F.max("id"), F.max("contextid")).first())
    roleid = supervisor_roleid if supervisor_roleid is not None else (sup["r"] or 0)
    ctx = roles.where(F.col("contextlevel") == config.CONTEXT_USER).groupBy(
        F.col("instanceid").alias("learner_id")
    ).agg(F.min("contextid").alias("contextid"))
    added = assign_new_ids(
        ops.where(F.col("op") == "add").join(ctx, "learner_id", "left"),
        ["learner_id", "holder_id"],
        int(max_id),
    ).select(
        "id",
        F.lit(roleid).cast("bigint").alias("roleid"),
        F.lit("supervisor").alias("role"),
        # A learner without a context gets a new one of their own.
        F.coalesce("contextid", F.lit(max_context) + F.col("learner_id")).alias("contextid"),
        F.lit(config.CONTEXT_USER).alias("contextlevel"),
        F.col("learner_id").alias("instanceid"),
        F.col("holder_id").alias("userid"),
        F.lit(now).cast("bigint").alias("timemodified"),
        F.lit(0).cast("bigint").alias("modifierid"),
        F.lit("insert").alias("op"),
    )
    return deleted.select(*ROLE_COLUMNS, "op").unionByName(added)


def new_role_snapshot(roles: DataFrame, ops: DataFrame, now: int) -> DataFrame:
    """Role assignments after the sync."""
    return apply_changes(roles.select(*ROLE_COLUMNS), role_changes(roles, ops, now))


def position_grants(
    ops: DataFrame,
    users: DataFrame,
    positionid: int = config.SUPERVISOR_POSITION,
    organisationid: int = config.SUPERVISOR_ORGANISATION,
    granted: DataFrame | None = None,
) -> DataFrame:
    """Newly added supervisors without the supervisor position in the
    configured organisation get it. ``granted`` holds earlier grants that
    ``users`` does not show yet."""
    holders = ops.where(F.col("op") == "add").select(F.col("holder_id").alias("userid")).distinct()
    has = users.where(
        F.exists(
            "job_assignments",
            lambda j: (j["positionid"] == positionid) & (j["organisationid"] == organisationid),
        )
    ).select(F.col("id").alias("userid"))
    if granted is not None:
        has = has.unionByName(granted.select("userid"))
    return holders.join(has, "userid", "left_anti").select(
        "userid",
        F.lit(positionid).cast("bigint").alias("positionid"),
        F.lit(organisationid).cast("bigint").alias("organisationid"),
    )


def position_changes(users: DataFrame, positions: DataFrame) -> DataFrame:
    """The granted positions as changed rows of the user table."""
    granted = F.struct("positionid", "organisationid")
    held = positions.groupBy(F.col("userid").alias("id")).agg(F.collect_set(granted).alias("_granted"))
    rows = users.join(held, "id").withColumn(
        "job_assignments", F.concat(F.coalesce("job_assignments", F.array().cast(users.schema["job_assignments"].dataType)), "_granted")
    )
    return rows.select(*users.columns, F.lit("update").alias("op"))


@dataclass
class SupervisorSync:
    ops: DataFrame
    roles_snapshot: DataFrame
    positions: DataFrame


def supervisor_sync(feed: DataFrame, users: DataFrame, roles: DataFrame, now: int = config.DEFAULT_NOW) -> SupervisorSync:
    ops = reconcile_supervisors(latest_valid_people(feed), users, roles)
    return SupervisorSync(
        ops=ops,
        roles_snapshot=new_role_snapshot(roles, ops, now),
        positions=position_grants(ops, users),
    )
