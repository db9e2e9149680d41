"""Reconciliation of the CRM people feed into LMS users.

The feed handler of a classic LMS integration loops over records and writes
as it goes. Here a batch of records is reconciled as sets against the
snapshot taken before the batch:

1. parse and quarantine (``sources.feeds.parse_people``),
2. normalise and keep the last record per person,
3. match to users by three tiers of keys, one left join per tier,
4. validate unmatched records and build new users,
5. diff matched users column by column,
6. derive the id-map, profile-field, supervisor-slot and role changes,
7. report one outcome per record.

Contests that a sequential loop settles by arrival order are settled by rule:
the lowest ``seq`` wins a contested new e-mail or username, and the highest
``seq`` wins a contested existing user.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markflow import config
from markflow.functions.columns import local_part
from markflow.operators.relational import first_claims, first_per_key, latest_per_key, newer_than, one_per_key
from markflow.sources.feeds import parse_people

TEXT_FIELDS = ("person_id", "username", "firstname", "lastname", "email", "organisation")
PHONE_FIELDS = ("mobile", "landline")

# User columns compared with the feed, in reporting order, and the feed value
# each is compared with.
COMPARED = (
    ("username", "username"),
    ("firstname", "firstname"),
    ("lastname", "lastname"),
    ("idnumber", "person_id"),
    ("department", "organisation"),
    ("email", "email"),
    ("phone1", "mobile"),
    ("phone2", "landline"),
    ("suspended", "suspended"),
    ("auth", "auth"),
)


@dataclass(frozen=True)
class PeopleConfig:
    username_pattern: str = config.USERNAME_PATTERN
    text_limit: int = config.TEXT_LIMIT
    phone_limit: int = config.PHONE_LIMIT


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


# 2. Normalise ---------------------------------------------------------------
def normalise_people(parsed: DataFrame) -> DataFrame:
    """Valid records, one per ``seq``: username lower-cased (a non-empty
    principal name replaces it), auth forced to oidc, status mapped to the
    suspended flag with a warning for unknown values."""
    valid = parsed.where(F.col("valid")).dropDuplicates(["seq"])
    upn = F.col("userprincipalname")
    status = F.lower(F.col("status"))
    return valid.select(
        "seq",
        "received",
        F.col("id").alias("person_id"),
        F.when(_nonempty(upn), F.lower(upn)).otherwise(F.lower("username")).alias("username"),
        "email",
        "firstname",
        "lastname",
        F.lit("oidc").alias("auth"),
        F.when(status == "inactive", F.lit(1)).otherwise(F.lit(0)).alias("suspended"),
        F.coalesce(
            _nonempty(F.col("status")) & ~status.isin("active", "inactive"), F.lit(False)
        ).alias("status_warning"),
        F.col("username").alias("raw_username"),
        "mobile",
        "landline",
        "organisation",
        "modified",
        "assessorgroup",
        "trainingsupervisorid",
        "userprincipalname",
        "agents",
    )


def latest_per_person(normalised: DataFrame) -> DataFrame:
    """The last record (highest seq) of each person id."""
    return latest_per_key(normalised, ["person_id"], "seq")


# 3. Match ----------------------------------------------------------------------
def match_people(latest: DataFrame, users: DataFrame) -> DataFrame:
    """Adds ``userid`` and ``tier`` (1: external id, username and e-mail;
    2: username and e-mail; 3: external id). The first tier with a hit wins,
    the lowest user id within a tier; exact, case-sensitive text. An empty
    external id matches nobody. Each tier
    is a left equi-join to users reduced to one id per key, so a record never
    multiplies."""
    cand = users.where(F.col("deleted") == 0).select(
        "id", F.col("idnumber").alias("person_id"), "username", "email"
    )
    with_ext = cand.where(_nonempty(F.col("person_id")))
    t1 = with_ext.groupBy("person_id", "username", "email").agg(F.min("id").alias("_t1"))
    t2 = cand.groupBy("username", "email").agg(F.min("id").alias("_t2"))
    t3 = with_ext.groupBy("person_id").agg(F.min("id").alias("_t3"))
    m = (
        latest.join(t1, ["person_id", "username", "email"], "left")
        .join(t2, ["username", "email"], "left")
        .join(t3, ["person_id"], "left")
    )
    return m.withColumns(
        {
            "userid": F.coalesce("_t1", "_t2", "_t3"),
            "tier": F.when(F.col("_t1").isNotNull(), F.lit(1))
            .when(F.col("_t2").isNotNull(), F.lit(2))
            .when(F.col("_t3").isNotNull(), F.lit(3)),
        }
    ).drop("_t1", "_t2", "_t3")


# 4. Validate and create ------------------------------------------------------------
def _too_long(cfg: PeopleConfig) -> Column:
    cond = F.lit(False)
    for f in TEXT_FIELDS:
        cond = cond | F.coalesce(F.length(f) > cfg.text_limit, F.lit(False))
    for f in PHONE_FIELDS:
        cond = cond | F.coalesce(F.length(f) > cfg.phone_limit, F.lit(False))
    return cond


def validate_new_people(unmatched: DataFrame, users: DataFrame, cfg: PeopleConfig = PeopleConfig()) -> DataFrame:
    """Adds ``reason`` (null when valid); the first failed check wins.

    An e-mail equal (case ignored) to any user's, deleted users included, is
    in use. Among valid records contesting one e-mail or username, the lowest
    seq wins and the others are 'email in use'.
    """
    in_use = (
        users.where(_nonempty(F.col("email")))
        .select(F.lower("email").alias("_email_key"))
        .distinct()
        .withColumn("_in_use", F.lit(True))
    )
    required = [
        F.col("person_id"), F.col("raw_username"), F.col("firstname"), F.col("lastname"),
        F.col("email"), F.col("mobile"), F.col("landline"), F.col("organisation"),
        F.col("modified"), F.col("assessorgroup"), F.col("trainingsupervisorid"), F.col("agents"),
    ]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | c.isNull()
    rows = unmatched.withColumn("_email_key", F.lower("email")).join(in_use, "_email_key", "left")
    reason = (
        F.when(any_null, F.lit("missing field"))
        .when(F.col("username") == "", F.lit("empty username"))
        .when(~F.col("username").rlike(cfg.username_pattern), F.lit("invalid username"))
        .when(F.col("email") == "", F.lit("empty email"))
        .when(F.coalesce("_in_use", F.lit(False)), F.lit("email in use"))
        .when(_too_long(cfg), F.lit("too long"))
    )
    checked = rows.withColumn("reason", reason).drop("_in_use")
    claims = checked.where(F.col("reason").isNull()).select("seq", "_email_key", F.lower("username").alias("_user_key"))
    won = first_claims(claims, "seq", ["_email_key", "_user_key"]).select("seq", F.lit(True).alias("_won"))
    out = checked.join(won, "seq", "left").withColumn(
        "reason",
        F.when(F.col("reason").isNull() & F.col("_won").isNull(), F.lit("email in use")).otherwise(F.col("reason")),
    )
    return out.drop("_email_key", "_won").withColumn(
        "valid", F.col("reason").isNull()
    )


def max_user_id(users: DataFrame) -> int:
    """The highest existing user id (one scalar; 0 for an empty table)."""
    value = users.agg(F.max("id").alias("m")).first()["m"]
    return int(value) if value is not None else 0


def create_users(valid_new: DataFrame, base_id: int, now: int) -> DataFrame:
    """New user rows. The id is ``base_id + seq + 1``: distinct, above every
    existing id and independent of partitioning, with no global window."""
    return valid_new.select(
        (F.lit(base_id) + F.col("seq") + F.lit(1)).alias("id"),
        "person_id",
        "seq",
        "username",
        F.col("person_id").alias("idnumber"),
        "firstname",
        "lastname",
        "email",
        F.coalesce("organisation", F.lit("")).alias("department"),
        F.coalesce("mobile", F.lit("")).alias("phone1"),
        F.coalesce("landline", F.lit("")).alias("phone2"),
        F.lit("*").alias("city"),
        F.lit("oidc").alias("auth"),
        F.col("suspended").cast("int").alias("suspended"),
        F.lit(0).alias("deleted"),
        F.lit(now).cast("bigint").alias("timecreated"),
        F.lit(now).cast("bigint").alias("timemodified"),
        F.lit(0).cast("bigint").alias("lastaccess"),
    )


# 5. Diff -------------------------------------------------------------------------
def _differs(user_col: str, feed_col: str) -> Column:
    u = F.coalesce(F.col(f"u_{user_col}").cast("string"), F.lit(""))
    f = F.coalesce(F.col(feed_col).cast("string"), F.lit(""))
    return u != f


def diff_users(matched: DataFrame, users: DataFrame, cfg: PeopleConfig = PeopleConfig()) -> DataFrame:
    """For matched records (the highest seq per user), the user columns that
    differ from the feed, in a fixed order. Null equals empty text; the
    modified time is ignored. ``rejected`` marks an over-long new value, in
    which case nothing is written."""
    per_user = latest_per_key(matched, ["userid"], "seq")
    u = users.select(F.col("id").alias("userid"), *[F.col(c).alias(f"u_{c}") for c, _ in COMPARED])
    rows = per_user.join(u, "userid", "inner")
    changed = F.array_compact(
        F.array(*[F.when(_differs(c, f), F.lit(c)) for c, f in COMPARED])
    )
    return rows.withColumns({"changed": changed, "rejected": _too_long(cfg)})


def user_changes(diffs: DataFrame) -> DataFrame:
    return diffs.where(F.size("changed") > 0).select("userid", "seq", "changed", "rejected")


USER_COLUMNS = (
    "id", "username", "idnumber", "firstname", "lastname", "email", "department", "phone1",
    "phone2", "city", "auth", "suspended", "deleted", "timecreated", "timemodified",
    "lastaccess", "sourcedid", "programmes", "enrolments", "course_completions", "goals",
    "job_assignments",
)


def updated_user_rows(diffs: DataFrame, users: DataFrame, now: int) -> DataFrame:
    """Full user rows after the accepted (not rejected) changes, with the
    external-id map entry set to the person id."""
    accepted = diffs.where((F.size("changed") > 0) & ~F.col("rejected")).select(
        F.col("userid").alias("id"),
        F.coalesce("username", F.lit("")).alias("n_username"),
        F.coalesce("firstname", F.lit("")).alias("n_firstname"),
        F.coalesce("lastname", F.lit("")).alias("n_lastname"),
        F.col("person_id").alias("n_idnumber"),
        F.coalesce("organisation", F.lit("")).alias("n_department"),
        F.coalesce("email", F.lit("")).alias("n_email"),
        F.coalesce("mobile", F.lit("")).alias("n_phone1"),
        F.coalesce("landline", F.lit("")).alias("n_phone2"),
        F.col("suspended").alias("n_suspended"),
        F.col("auth").alias("n_auth"),
    )
    rows = users.join(accepted, "id", "inner")
    replaced = {c: F.col(f"n_{c}") for c, _ in COMPARED}
    replaced["timemodified"] = F.lit(now).cast("bigint")
    replaced["sourcedid"] = F.col("n_idnumber")
    return rows.select(*[replaced.get(c, F.col(c)).alias(c) for c in USER_COLUMNS])


def created_user_rows(creates: DataFrame) -> DataFrame:
    empty = {
        "sourcedid": F.col("person_id"),
        "programmes": F.array().cast("array<bigint>"),
        "enrolments": F.array().cast("array<struct<courseid:bigint,status:int>>"),
        "course_completions": F.array().cast(
            "array<struct<course:bigint,status:int,timecompleted:bigint>>"
        ),
        "goals": F.array().cast(
            "array<struct<planid:bigint,courseid:bigint,startdate:bigint,enddate:bigint>>"
        ),
        "job_assignments": F.array().cast("array<struct<positionid:bigint,organisationid:bigint>>"),
    }
    return creates.select(*[empty.get(c, F.col(c)).alias(c) for c in USER_COLUMNS])


# 6. Derived changes -----------------------------------------------------------------
def id_map_changes(creates: DataFrame, diffs: DataFrame, users: DataFrame) -> DataFrame:
    """The external-id map entry of each created or changed user: insert when
    the user has none, update when it differs, nothing when equal."""
    created = creates.select(
        F.col("id").alias("userid"), F.col("person_id").alias("sourcedid"), F.lit(None).cast("string").alias("current")
    )
    changed = (
        diffs.where((F.size("changed") > 0) & ~F.col("rejected"))
        .select("userid", F.col("person_id").alias("sourcedid"))
        .join(users.select(F.col("id").alias("userid"), F.col("sourcedid").alias("current")), "userid")
    )
    both = created.unionByName(changed)
    return both.select(
        "userid",
        "sourcedid",
        F.when(F.col("current").isNull() | (F.col("current") == ""), F.lit("insert"))
        .when(F.col("current") != F.col("sourcedid"), F.lit("update"))
        .alias("op"),
    ).where(F.col("op").isNotNull())


def _current_fields(profile: DataFrame, fields) -> DataFrame:
    return (
        profile.where(F.col("fieldid").isin(list(fields)))
        .groupBy("userid", "fieldid")
        .agg(F.min("data").alias("current"))
    )


def synced_people(
    matched: DataFrame, creates: DataFrame, checked: DataFrame, per_user: bool = True
) -> DataFrame:
    """Every person the batch synced, with its user id and whether it was
    created: matched records (the highest seq per user unless ``per_user``
    is false) and new users."""
    if per_user:
        matched = latest_per_key(matched, ["userid"], "seq")
    m = matched.select(
        "seq", "person_id", "userid", "username", "email", "assessorgroup",
        "trainingsupervisorid", "agents", F.lit(False).alias("created"),
    )
    c = creates.join(
        checked.select("seq", "assessorgroup", "trainingsupervisorid", "agents"), "seq"
    ).select(
        "seq", "person_id", F.col("id").alias("userid"), "username", "email", "assessorgroup",
        "trainingsupervisorid", "agents", F.lit(True).alias("created"),
    )
    return m.unionByName(c)


def profile_field_changes(people: DataFrame, profile: DataFrame) -> DataFrame:
    """Member number (field 10) and assessor group (field 6) for every synced
    person, compared with the stored value: insert when absent (an empty
    member number is not inserted for an existing user), update when it
    differs, nothing when equal."""
    group = F.when(_nonempty(F.col("assessorgroup")), F.col("assessorgroup")).otherwise(
        F.lit(config.NOT_ASSIGNED)
    )
    wanted = people.select(
        "userid",
        "created",
        F.explode(
            F.array(
                F.struct(F.lit(config.FIELD_MEMBER_NUMBER).alias("fieldid"), local_part("username").alias("data")),
                F.struct(F.lit(config.FIELD_GROUP).alias("fieldid"), group.alias("data")),
            )
        ).alias("w"),
    ).select("userid", "created", F.col("w.fieldid").alias("fieldid"), F.col("w.data").alias("data"))
    current = _current_fields(profile, [config.FIELD_MEMBER_NUMBER, config.FIELD_GROUP])
    rows = wanted.join(current, ["userid", "fieldid"], "left")
    op = (
        F.when(
            F.col("current").isNull(),
            F.when(
                (F.col("fieldid") == config.FIELD_MEMBER_NUMBER)
                & (F.col("data") == "")
                & ~F.col("created"),
                F.lit(None),
            ).otherwise(F.lit("insert")),
        )
        .when(F.col("current") != F.col("data"), F.lit("update"))
    )
    return (
        rows.withColumn("op", op)
        .where(F.col("op").isNotNull())
        .select("userid", F.col("fieldid").cast("int").alias("fieldid"), "data", "op")
        .dropDuplicates(["userid", "fieldid"])
    )


def pick_supervisor(people: DataFrame, users: DataFrame) -> DataFrame:
    """The first agent typed exactly 'Supervisor' among the first two,
    resolved to a non-deleted user by external id (and, for an existing
    learner, also by the agent's e-mail). Lowest user id wins; unresolved
    records give no row."""
    sup = F.try_element_at(
        F.filter(F.slice("agents", 1, 2), lambda a: a["type"] == "Supervisor"), F.lit(1)
    )
    rows = people.select(
        "seq", F.col("userid").alias("learner_id"), "created", "trainingsupervisorid",
        sup["id"].alias("supervisor_ext"), sup["email"].alias("agent_email"),
    ).where(F.col("supervisor_ext").isNotNull())
    live = users.where((F.col("deleted") == 0) & _nonempty(F.col("idnumber")))
    by_id = live.groupBy(F.col("idnumber").alias("supervisor_ext")).agg(F.min("id").alias("_by_id"))
    by_id_email = live.groupBy(
        F.col("idnumber").alias("supervisor_ext"), F.col("email").alias("agent_email")
    ).agg(F.min("id").alias("_by_id_email"))
    resolved = rows.join(by_id, "supervisor_ext", "left").join(
        by_id_email, ["supervisor_ext", "agent_email"], "left"
    )
    return resolved.select(
        "seq",
        "learner_id",
        F.when(F.col("created"), F.col("_by_id")).otherwise(F.col("_by_id_email")).alias("supervisor_id"),
        "supervisor_ext",
        "trainingsupervisorid",
    ).where(F.col("supervisor_id").isNotNull())


def supervisor_slot_writes(picks: DataFrame, profile: DataFrame, users: DataFrame) -> DataFrame:
    """Writes the supervisor's external id into the primary slot (field 9) of
    learner and supervisor when the supervisor's primary slot is free, 'Not
    assigned' or already this record's training supervisor; else into the
    secondary slot (field 11). The other slot is reset where it exists.
    Colliding writes: learner value, then supervisor value, then reset, then
    lowest seq. Only real changes are returned."""
    primary, secondary = config.FIELD_PRIMARY_SUPERVISOR, config.FIELD_SECONDARY_SUPERVISOR
    current = _current_fields(profile, [primary, secondary])
    sup_primary = current.where(F.col("fieldid") == primary).select(
        F.col("userid").alias("supervisor_id"), F.col("current").alias("sup_primary")
    )
    sup_ext = users.select(F.col("id").alias("supervisor_id"), F.col("idnumber").alias("sup_idnumber"))
    rows = picks.join(sup_primary, "supervisor_id", "left").join(sup_ext, "supervisor_id", "left")
    use_primary = (
        F.col("sup_primary").isNull()
        | (F.col("sup_primary") == config.NOT_ASSIGNED)
        | (F.col("sup_primary") == F.col("trainingsupervisorid"))
    )
    target = F.when(use_primary, F.lit(primary)).otherwise(F.lit(secondary))
    other = F.when(use_primary, F.lit(secondary)).otherwise(F.lit(primary))
    value = F.col("sup_idnumber")
    writes = rows.select(
        "seq",
        F.explode(
            F.array(
                F.struct(F.col("learner_id").alias("userid"), target.alias("fieldid"), value.alias("data"), F.lit(0).alias("rank")),
                F.struct(F.col("supervisor_id").alias("userid"), target.alias("fieldid"), value.alias("data"), F.lit(1).alias("rank")),
                F.struct(F.col("learner_id").alias("userid"), other.alias("fieldid"), F.lit(config.NOT_ASSIGNED).alias("data"), F.lit(2).alias("rank")),
                F.struct(F.col("supervisor_id").alias("userid"), other.alias("fieldid"), F.lit(config.NOT_ASSIGNED).alias("data"), F.lit(2).alias("rank")),
            )
        ).alias("w"),
    ).select("seq", "w.userid", "w.fieldid", "w.data", "w.rank")
    writes = writes.join(current, ["userid", "fieldid"], "left").where(
        (F.col("rank") < 2) | F.col("current").isNotNull()
    )
    chosen = first_per_key(writes, ["userid", "fieldid"], ["rank", "seq"])
    return chosen.where(
        F.col("current").isNull() | (F.col("current") != F.col("data"))
    ).select("userid", F.col("fieldid").cast("int").alias("fieldid"), "data")


def verifier_role_grants(picks: DataFrame, roles: DataFrame) -> DataFrame:
    """Resolved supervisors lacking the site-level verifier role."""
    has = roles.where(
        (F.lower("role") == "verifier") & (F.col("contextlevel") == config.CONTEXT_SYSTEM)
    ).select(F.col("userid").alias("supervisor_id"))
    return (
        picks.select("supervisor_id")
        .distinct()
        .join(has, "supervisor_id", "left_anti")
        .select(
            "supervisor_id",
            F.lit("verifier").alias("role"),
            F.lit(config.CONTEXT_SYSTEM).alias("contextlevel"),
        )
    )


def single_slot_writes(people: DataFrame, profile: DataFrame) -> DataFrame:
    """The older single-slot rule: the primary supervisor slot holds the
    record's training supervisor id, or the person's own id when that is
    empty. Unknown supervisors are still stored."""
    wanted = people.select(
        "userid",
        F.lit(config.FIELD_PRIMARY_SUPERVISOR).alias("fieldid"),
        F.when(_nonempty(F.col("trainingsupervisorid")), F.col("trainingsupervisorid"))
        .otherwise(F.col("person_id"))
        .alias("data"),
    )
    current = _current_fields(profile, [config.FIELD_PRIMARY_SUPERVISOR])
    rows = wanted.join(current, ["userid", "fieldid"], "left")
    return rows.select(
        "userid",
        F.col("fieldid").cast("int").alias("fieldid"),
        "data",
        F.when(F.col("current").isNull(), F.lit("insert"))
        .when(F.col("current") != F.col("data"), F.lit("update"))
        .alias("op"),
    ).where(F.col("op").isNotNull())


def align_principal_names(normalised: DataFrame, users: DataFrame) -> DataFrame:
    """Opt-in pass: where a record has a principal name, make the username
    and e-mail of the user with that name (case ignored) match it exactly."""
    latest = latest_per_person(normalised.where(_nonempty(F.col("userprincipalname"))))
    live = users.where(F.col("deleted") == 0).select(
        F.col("id").alias("userid"), F.col("username").alias("u_username"),
        F.col("email").alias("u_email"), F.lower("username").alias("_key"),
    )
    # The newest record of a user decides, also when it asks for no change.
    rows = latest.withColumn("_key", F.lower("userprincipalname")).join(live, "_key")
    best = latest_per_key(rows, ["userid"], "seq")
    return best.where(
        ~F.col("u_username").eqNullSafe(F.col("userprincipalname"))
        | ~F.col("u_email").eqNullSafe(F.col("userprincipalname"))
    ).select(
        "userid",
        F.col("userprincipalname").alias("username"),
        F.col("userprincipalname").alias("email"),
    )


# 7. Whole batch ------------------------------------------------------------------------
def _identity_stage(name: str, df: DataFrame) -> DataFrame:
    return df


class PeopleSync:
    """Every table one batch of the people sync produces, built on first
    use: asking for one step's table plans only that step and what it
    depends on.

    ``stage(name, df)`` may materialise the shared intermediate tables
    (matches, validation, diffs) so that the many outputs derived from them
    do not each recompute the parse and the joins; by default each output
    is one lazy plan.
    """

    def __init__(
        self,
        feed: DataFrame,
        users: DataFrame,
        profile: DataFrame,
        roles: DataFrame,
        now: int = config.DEFAULT_NOW,
        cfg: PeopleConfig = PeopleConfig(),
        stage=_identity_stage,
        applied: DataFrame | None = None,
    ):
        self.feed, self.users, self.profile, self.roles = feed, users, profile, roles
        self.now, self.cfg, self.stage, self.applied = now, cfg, stage, applied

    @cached_property
    def parsed(self) -> DataFrame:
        """A caller that makes several tables of these sets them to a stored copy."""
        return parse_people(self.feed)

    @cached_property
    def normalised(self) -> DataFrame:
        return normalise_people(self.parsed)

    @cached_property
    def latest(self) -> DataFrame:
        """The last record per person, unless an earlier batch has applied a
        later one."""
        return newer_than(latest_per_person(self.normalised), self.applied, ["person_id"], "seq")

    @cached_property
    def matches(self) -> DataFrame:
        return self.stage("matches", match_people(self.latest, self.users))

    @cached_property
    def matched(self) -> DataFrame:
        return self.matches.where(F.col("userid").isNotNull())

    @cached_property
    def validation(self) -> DataFrame:
        unmatched = self.matches.where(F.col("userid").isNull()).drop("userid", "tier")
        return self.stage("validation", validate_new_people(unmatched, self.users, self.cfg))

    @cached_property
    def creates(self) -> DataFrame:
        return create_users(self.validation.where(F.col("valid")), max_user_id(self.users), self.now)

    @cached_property
    def diffs(self) -> DataFrame:
        return self.stage("diffs", diff_users(self.matched, self.users, self.cfg))

    @cached_property
    def changes(self) -> DataFrame:
        return user_changes(self.diffs)

    @cached_property
    def user_changes(self) -> DataFrame:
        return user_change_rows(self.diffs, self.creates, self.users, self.now)

    @cached_property
    def users_snapshot(self) -> DataFrame:
        from markflow.sources.sinks import apply_changes

        return apply_changes(self.users.select(*USER_COLUMNS), self.user_changes, ["id"])

    @cached_property
    def people(self) -> DataFrame:
        return synced_people(self.matched, self.creates, self.validation)

    @cached_property
    def id_map(self) -> DataFrame:
        return id_map_changes(self.creates, self.diffs, self.users)

    @cached_property
    def profile_changes(self) -> DataFrame:
        return profile_field_changes(self.people, self.profile)

    @cached_property
    def users_after(self) -> DataFrame:
        """The user table supervisors are resolved against: the snapshot
        with this batch's creates and updates applied, as a record-by-record
        sync would see it. A caller that has written the snapshot sets this
        to the written table."""
        return self.users_snapshot

    @cached_property
    def supervisor_picks(self) -> DataFrame:
        every_record = synced_people(self.matched, self.creates, self.validation, per_user=False)
        return pick_supervisor(every_record, self.users_after)

    @cached_property
    def slot_writes(self) -> DataFrame:
        return supervisor_slot_writes(self.supervisor_picks, self.profile, self.users_after)

    @cached_property
    def verifier_grants(self) -> DataFrame:
        return verifier_role_grants(self.supervisor_picks, self.roles)

    @cached_property
    def single_slot(self) -> DataFrame:
        return single_slot_writes(self.people, self.profile)

    @cached_property
    def principal_names(self) -> DataFrame:
        return align_principal_names(self.normalised, self.users)

    @cached_property
    def events(self) -> DataFrame:
        return user_events(self.creates, updated_user_rows(self.diffs, self.users, self.now), self.now)

    @cached_property
    def outcomes(self) -> DataFrame:
        """One outcome per distinct seq."""
        matched = self.matched
        rows = self.parsed.dropDuplicates(["seq"]).select(
            "seq", F.col("id").alias("person_id"), "valid", "is_object", "missing"
        )
        kept = self.matches.select("seq", F.lit(True).alias("_kept"))
        winners = latest_per_key(matched, ["userid"], "seq").select(
            "seq", F.col("userid").alias("_matched_user")
        )
        lost_contest = matched.select("seq").join(winners.select("seq"), "seq", "left_anti").withColumn(
            "_lost", F.lit(True)
        )
        diff_flags = self.diffs.select("seq", (F.size("changed") > 0).alias("_changed"), "rejected")
        check_flags = self.validation.select("seq", F.col("reason").alias("_reject_reason"))
        created_ids = self.creates.select("seq", F.col("id").alias("_new_id"))
        o = (
            rows.join(kept, "seq", "left")
            .join(winners, "seq", "left")
            .join(lost_contest, "seq", "left")
            .join(diff_flags, "seq", "left")
            .join(check_flags, "seq", "left")
            .join(created_ids, "seq", "left")
        )
        matched_user = F.col("_matched_user").isNotNull()
        outcome = (
            F.when(~F.col("valid"), F.lit("invalid"))
            .when(F.col("_kept").isNull() | F.col("_lost").isNotNull(), F.lit("superseded"))
            .when(matched_user & F.col("_changed") & F.col("rejected"), F.lit("rejected"))
            .when(matched_user & F.col("_changed"), F.lit("updated"))
            .when(matched_user, F.lit("unchanged"))
            .when(F.col("_reject_reason").isNotNull(), F.lit("rejected"))
            .otherwise(F.lit("created"))
        )
        return o.withColumn("outcome", outcome).select(
            "seq",
            "person_id",
            "outcome",
            F.when(F.col("outcome") == "invalid", _invalid_reason())
            .when((F.col("outcome") == "rejected") & matched_user, F.lit("too long"))
            .when(F.col("outcome") == "rejected", F.col("_reject_reason"))
            .alias("reason"),
            F.when(F.col("outcome").isin("updated", "unchanged", "rejected"), F.col("_matched_user"))
            .when(F.col("outcome") == "created", F.col("_new_id"))
            .alias("userid"),
            F.col("outcome").isin("rejected", "invalid").alias("alert"),
        )


def _invalid_reason() -> Column:
    return F.when(~F.col("is_object"), F.lit("not an object")).otherwise(F.try_element_at("missing", F.lit(1)))


def user_change_rows(diffs: DataFrame, creates: DataFrame, users: DataFrame, now: int) -> DataFrame:
    """The keyed change table of the user table: ``insert`` rows for new
    users and ``update`` rows (the full new row) for accepted changes."""
    return (
        created_user_rows(creates)
        .withColumn("op", F.lit("insert"))
        .unionByName(updated_user_rows(diffs, users, now).withColumn("op", F.lit("update")))
    )


def people_sync(
    feed: DataFrame,
    users: DataFrame,
    profile: DataFrame,
    roles: DataFrame,
    now: int = config.DEFAULT_NOW,
    cfg: PeopleConfig = PeopleConfig(),
    stage=_identity_stage,
    applied: DataFrame | None = None,
) -> PeopleSync:
    """Reconcile one batch of person records against the current snapshot.
    ``applied`` holds the last ``seq`` that earlier batches applied per person."""
    return PeopleSync(feed, users, profile, roles, now, cfg, stage, applied)


def user_events(creates: DataFrame, updated: DataFrame, now: int) -> DataFrame:
    """user_created per new user; user_suspended per created or updated user
    whose resulting suspended flag is 1."""
    created = creates.select(
        F.lit("user_created").alias("event"), F.col("id").alias("userid"), F.col("id").alias("objectid")
    )
    suspended = (
        creates.select("id", "suspended")
        .unionByName(updated.select("id", "suspended"))
        .where(F.col("suspended") == 1)
        .select(F.lit("user_suspended").alias("event"), F.col("id").alias("userid"), F.col("id").alias("objectid"))
    )
    return created.unionByName(suspended).withColumn("time", F.lit(now).cast("bigint"))


def profile_row_changes(profile: DataFrame, *changes: DataFrame) -> DataFrame:
    """Field writes as changed rows of the profile table: each written
    (userid, fieldid) takes the new value; fields not stored before get new
    row ids above the current maximum. Later change tables win over earlier ones."""
    from markflow.operators.relational import assign_new_ids

    writes = None
    for rank, ch in enumerate(changes):
        rows = ch.select("userid", F.col("fieldid").cast("int").alias("fieldid"), "data", F.lit(rank).alias("_rank"))
        writes = rows if writes is None else writes.unionByName(rows)
    writes = one_per_key(writes, ["userid", "fieldid"], [F.col("_rank").desc()]).drop("_rank")
    current = profile.select("id", "userid", "fieldid", "dataformat")
    updated = writes.join(current, ["userid", "fieldid"], "inner").withColumn("op", F.lit("update"))
    fresh = writes.join(current, ["userid", "fieldid"], "left_anti")
    max_id = profile.agg(F.max("id").alias("m")).first()["m"] or 0
    inserted = assign_new_ids(fresh, ["userid", "fieldid"], int(max_id)).withColumns(
        {"dataformat": F.lit(0), "op": F.lit("insert")}
    )
    return updated.unionByName(inserted).select(*profile.columns, "op")


def granted_role_rows(roles: DataFrame, grants: DataFrame, now: int) -> DataFrame:
    """The verifier grants as new rows of the role table, with ids above the
    current maximum."""
    from markflow.operators.relational import assign_new_ids

    max_id = roles.agg(F.max("id").alias("m")).first()["m"] or 0
    roleid = roles.where(F.col("role") == "verifier").agg(F.min("roleid").alias("r")).first()["r"] or 0
    added = assign_new_ids(grants, ["supervisor_id"], int(max_id)).select(
        "id",
        F.lit(roleid).cast("bigint").alias("roleid"),
        F.col("role"),
        F.lit(config.SYSTEM_CONTEXT_ID).cast("bigint").alias("contextid"),
        F.col("contextlevel").cast("int").alias("contextlevel"),
        F.lit(0).cast("bigint").alias("instanceid"),
        F.col("supervisor_id").alias("userid"),
        F.lit(now).cast("bigint").alias("timemodified"),
        F.lit(0).cast("bigint").alias("modifierid"),
    )
    return added.select(*roles.columns, F.lit("insert").alias("op"))
