"""Declared schemas of the learning-management tables and the CRM feeds.

Tables are always read with these schemas, never inferred, so that a missing
or re-typed column fails at scan time instead of deep inside a report.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

GRADE = DecimalType(10, 5)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


COURSES = _struct(
    ("id", LongType()),
    ("category", LongType()),
    ("category_name", StringType()),
    ("category_path", StringType()),
    ("fullname", StringType()),
    ("shortname", StringType()),
    ("idnumber", StringType()),
    ("visible", IntegerType()),
)

QUIZZES = _struct(
    ("id", LongType()),
    ("course", LongType()),
    ("cmid", LongType()),
    ("gradeitemid", LongType()),
    ("name", StringType()),
    ("preferredbehaviour", StringType()),
    ("sumgrades", GRADE),
)

PROGRAMMES = _struct(
    ("id", LongType()),
    ("fullname", StringType()),
    ("visible", StringType()),
    ("courses", ArrayType(LongType())),
)

ENROLMENT = _struct(("courseid", LongType()), ("status", IntegerType()))
COURSE_COMPLETION = _struct(
    ("course", LongType()), ("status", IntegerType()), ("timecompleted", LongType())
)
GOAL = _struct(
    ("planid", LongType()),
    ("courseid", LongType()),
    ("startdate", LongType()),
    ("enddate", LongType()),
)
JOB_ASSIGNMENT = _struct(("positionid", LongType()), ("organisationid", LongType()))

LMS_USERS = _struct(
    ("id", LongType()),
    ("username", StringType()),
    ("idnumber", StringType()),
    ("firstname", StringType()),
    ("lastname", StringType()),
    ("email", StringType()),
    ("department", StringType()),
    ("phone1", StringType()),
    ("phone2", StringType()),
    ("city", StringType()),
    ("auth", StringType()),
    ("suspended", IntegerType()),
    ("deleted", IntegerType()),
    ("timecreated", LongType()),
    ("timemodified", LongType()),
    ("lastaccess", LongType()),
    ("sourcedid", StringType()),
    ("programmes", ArrayType(LongType())),
    ("enrolments", ArrayType(ENROLMENT)),
    ("course_completions", ArrayType(COURSE_COMPLETION)),
    ("goals", ArrayType(GOAL)),
    ("job_assignments", ArrayType(JOB_ASSIGNMENT)),
)

PROFILE_DATA = _struct(
    ("id", LongType()),
    ("userid", LongType()),
    ("fieldid", IntegerType()),
    ("data", StringType()),
    ("dataformat", IntegerType()),
)

ATTEMPTS = _struct(
    ("id", LongType()),
    ("uniqueid", LongType()),
    ("quiz", LongType()),
    ("userid", LongType()),
    ("attempt", IntegerType()),
    ("preview", IntegerType()),
    ("timestart", LongType()),
    ("timefinish", LongType()),
    ("timemodified", LongType()),
    ("sumgrades", GRADE),
)

GRADE_RECORD = _struct(
    ("id", LongType()),
    ("finalgrade", GRADE),
    ("feedback", StringType()),
    ("information", StringType()),
    ("overridden", LongType()),
    ("usermodified", LongType()),
    ("timemodified", LongType()),
)
OVERRIDE_RECORD = _struct(("id", LongType()), ("attempts", IntegerType()))
COMPLETION_RECORD = _struct(
    ("id", LongType()),
    ("completionstate", IntegerType()),
    ("viewed", IntegerType()),
    ("timemodified", LongType()),
    ("timecompleted", LongType()),
    ("reaggregate", LongType()),
)
CRITERION_RECORD = _struct(
    ("id", LongType()),
    ("course", LongType()),
    ("criteriaid", LongType()),
    ("rpl", StringType()),
    ("rplgrade", GRADE),
    ("timecompleted", LongType()),
    ("reaggregate", LongType()),
    ("status", IntegerType()),
)

QUIZ_STATE = _struct(
    ("id", LongType()),
    ("userid", LongType()),
    ("quiz", LongType()),
    ("grade", GRADE_RECORD),
    ("override", OVERRIDE_RECORD),
    ("completion", COMPLETION_RECORD),
    ("criterion", CRITERION_RECORD),
)

GRADE_HISTORY = _struct(
    ("id", LongType()),
    ("itemid", LongType()),
    ("userid", LongType()),
    ("timemodified", LongType()),
    ("usermodified", LongType()),
    ("finalgrade", GRADE),
)

ROLE_HOLDERS = _struct(
    ("id", LongType()),
    ("roleid", LongType()),
    ("role", StringType()),
    ("contextid", LongType()),
    ("contextlevel", IntegerType()),
    ("instanceid", LongType()),
    ("userid", LongType()),
    ("timemodified", LongType()),
    ("modifierid", LongType()),
)

ACTIVITY_LOG = _struct(
    ("id", LongType()),
    ("userid", LongType()),
    ("action", StringType()),
    ("target", StringType()),
    ("objectid", LongType()),
    ("relateduserid", LongType()),
    ("courseid", LongType()),
    ("timecreated", LongType()),
)

RAW_FEED = _struct(
    ("seq", LongType()),
    ("received", TimestampType()),
    ("body", StringType()),
)

COURSE_COMPLETIONS = _struct(
    ("id", LongType()),
    ("userid", LongType()),
    ("course", LongType()),
    ("status", IntegerType()),
    ("timecompleted", LongType()),
)

TABLES: dict[str, StructType] = {
    "courses": COURSES,
    "quizzes": QUIZZES,
    "programmes": PROGRAMMES,
    "lms_users": LMS_USERS,
    "profile_data": PROFILE_DATA,
    "attempts": ATTEMPTS,
    "quiz_state": QUIZ_STATE,
    "grade_history": GRADE_HISTORY,
    "role_holders": ROLE_HOLDERS,
    "activity_log": ACTIVITY_LOG,
    "course_completions": COURSE_COMPLETIONS,
    "people_feed": RAW_FEED,
    "activity_feed": RAW_FEED,
}

# Person records as the CRM sends them. Every value is kept as JSON text so
# that a number or boolean sent in place of a string is not lost.
AGENT = _struct(("id", StringType()), ("type", StringType()), ("email", StringType()))

PERSON_FIELDS = (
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
    "userprincipalname",
    "status",
)
PERSON_BODY = StructType(
    [StructField(name, StringType(), True) for name in PERSON_FIELDS]
    + [StructField("agents", ArrayType(AGENT), True)]
)

NAMED_ID = _struct(("id", StringType()), ("username", StringType()))
COURSE_REF = _struct(("id", StringType()), ("code", StringType()))
ACTIVITY_REF = _struct(("id", StringType()), ("name", StringType()), ("type", StringType()))
ACTIVITY_BODY = StructType(
    [
        StructField("id", StringType(), True),
        StructField("status", StringType(), True),
        StructField("person", NAMED_ID, True),
        StructField("course", COURSE_REF, True),
        StructField("activity", ACTIVITY_REF, True),
        StructField("modified", StringType(), True),
        StructField("lmscomplete", StringType(), True),
    ]
)

BOOLEAN = BooleanType()
