"""Site configuration: thresholds, field ids, exclusion lists and routing.

Nothing in the library reads the clock. Every job takes ``now`` (epoch
seconds) explicitly so that a rerun over the same tables gives the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The instant the bundled sample site is evaluated at: 2024-02-01 00:00 UTC.
DEFAULT_NOW = 1706745600

DAY = 86400
HALF_DAY = 43200

# Look-back windows of the queues, in seconds.
QUEUE_WINDOW = 864000  # ten days
MARKED_WINDOW = 864800  # the marked-by-me report uses a slightly longer window
BACKLOG_WINDOW = 31556926  # one year
ON_HOLD_WINDOW = 15778458  # half a year
OVERDUE_AFTER = 604800  # seven days to mark an attempt
# "Rounded age under 365 days" written as a bound on the raw column, so it
# can be pushed to the scan: floor((now - t + 43200) / 86400) < 365.
LOG_WINDOW = 365 * DAY - HALF_DAY

# The pass chances of attempts are told from 60 days before DEFAULT_NOW on.
CHANCES_FROM = DEFAULT_NOW - 60 * DAY

# Full marks of a final grade.
FULL_GRADE = 10

# Quiz behaviour that marks a hand-marked (written) quiz.
WRITTEN_BEHAVIOUR = "deferredfeedback"

# Custom profile fields of a user.
FIELD_GROUP = 6
FIELD_PRIMARY_SUPERVISOR = 9
FIELD_MEMBER_NUMBER = 10
FIELD_SECONDARY_SUPERVISOR = 11
FIELD_HIDDEN = 12
PROFILE_FIELDS = {
    FIELD_GROUP: "assessor_group",
    FIELD_PRIMARY_SUPERVISOR: "primary_supervisor",
    FIELD_MEMBER_NUMBER: "member_number",
    FIELD_SECONDARY_SUPERVISOR: "secondary_supervisor",
    FIELD_HIDDEN: "hidden",
}

NOT_ASSIGNED = "Not assigned"
NATIONAL_GROUP = "National"
GROUP_PREFIX = "Assessor Group"

# Context levels of role assignments.
CONTEXT_SYSTEM = 10
CONTEXT_USER = 30
# The one context of system level.
SYSTEM_CONTEXT_ID = 1

# Course completion status meaning complete.
COURSE_COMPLETE = 50

# Accounts that are never reported: the site admins and demo/test logins,
# and first names that mark demo or test accounts.
EXCLUDED_USER_IDS = tuple(range(1, 9))
EXCLUDED_NAME_PREFIXES = ("demo", "test")
STAFF_MAX_ID = 400
STAFF_DOMAIN = "@staff.example.com"
DEMO_PROGRAMME = "Demo Programme"

# Category that holds archived courses, hidden from the national reports.
ARCHIVE_CATEGORY = 11
ON_HOLD_EXCLUDED_CATEGORIES = (10, 11, 12)
CATEGORY_QUEUE_CATEGORIES = (2, 3)
UNASSIGNED_CATEGORIES = (2, 3)
COMPLETION_ERROR_EXCLUDED_COURSES = (1, 2)

# Assessors whose grading events count as activity, and the quizzes sampled
# for moderation.
ROSTER = tuple(range(1, 21))
MODERATION_QUIZ_PATTERN = "written assessment%"

# Account left out of the prior-learning audit.
RPL_AUDIT_EXCLUDED_USER = 2
# Course short-name prefix whose goals are never audited.
GOAL_AUDIT_EXCLUDED_PREFIX = "zz"

# Marker text the prior-learning sync writes, and the module types that may
# receive credit.
RPL_MARKER = "credited by feed"
RPL_ENABLED_MODULES = ("quiz",)

# Supervisor position granted by the supervisor sync.
SUPERVISOR_POSITION = 1
SUPERVISOR_ORGANISATION = 1

# Default mark of the change-feed poll: records modified in the 30 days
# before DEFAULT_NOW are new.
DEFAULT_LAST_SYNC = DEFAULT_NOW - 30 * DAY

# Feed validation.
USERNAME_PATTERN = "^[a-z0-9_.@-]+$"
TEXT_LIMIT = 100
PHONE_LIMIT = 20

PEOPLE_REQUIRED = (
    "id",
    "username",
    "firstname",
    "lastname",
    "email",
    "mobile",
    "landline",
    "organisation",
    "modified",
    "assessorgroup",
    "trainingsupervisorid",
    "agents",
)
ACTIVITY_REQUIRED = (
    "id",
    "person.id",
    "person.username",
    "course.id",
    "course.code",
    "activity.id",
    "activity.name",
    "activity.type",
    "modified",
)

# Special courses of the assessor routing: course A goes to one assessor from
# every group, course B only to the groups that teach it.
ROUTING_COURSE_A = 1
ROUTING_COURSE_B = 2


@dataclass(frozen=True)
class RoutingRule:
    """One assessor's share of the first-attempt and resit queues.

    ``group`` is the two-digit group number the viewer marks for, or None for
    a rule that routes by course alone. ``courses`` lists extra courses the
    viewer takes from every group; ``excluded_courses`` are never routed by
    the group branch.
    """

    viewer_id: int
    group: str | None
    excluded_courses: tuple[int, ...] = ()
    courses: tuple[int, ...] = ()


def default_routing() -> tuple[RoutingRule, ...]:
    """Group NN goes to viewer NN. Course A goes to viewer 7 from every group
    and stays with its own group only for group 20; course B stays with its
    own group only for groups 09 and 20."""
    rules = []
    a, b = ROUTING_COURSE_A, ROUTING_COURSE_B
    for n in range(1, 21):
        if n == 20:
            excluded: tuple[int, ...] = ()
        elif n == 9:
            excluded = (a,)
        else:
            excluded = (a, b)
        rules.append(RoutingRule(viewer_id=n, group=f"{n:02d}", excluded_courses=excluded))
    rules.append(RoutingRule(viewer_id=7, group=None, courses=(a,)))
    return tuple(rules)


@dataclass(frozen=True)
class SiteLinks:
    """Base URLs of the LMS and CRM, used to build action links."""

    lms_root: str = "https://lms.example.org"
    crm_person: str = "https://crm.example.com/person?id="
    webmail: str = "https://mail.example.org/mail/"


@dataclass(frozen=True)
class Templates:
    """Message templates for queue notifications.

    Placeholders in braces are filled per row: {firstname}, {course},
    {quiz}, {review_url}.
    """

    sender_cc: str = "elearning@example.org"
    office_cc: str = "office@example.org"
    subject: str = "Result for {quiz} ({course})"
    bodies: dict[str, str] = field(
        default_factory=lambda: {
            "pass": (
                "Dear {firstname}\n\nWell done: {quiz} is complete and counts "
                "towards {course}. See the comments here: {review_url}"
            ),
            "fail": (
                "Dear {firstname}\n\n{quiz} in {course} is not complete yet. Read the comments "
                "at {review_url}, then open the quiz again and extend the "
                "answers they name."
            ),
            "unlock": (
                "Dear {firstname}\n\nYou can take {quiz} in {course} once more."
            ),
        }
    )
