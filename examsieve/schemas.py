"""Schemas for input and persisted tables, plus shared grouping and join keys."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SITTING_KEY = ("student_id", "activity_id")
ITEM_KEY = ("content_item_name",)
VERSION_KEY = ("content_item_id", "content_item_name")
INSTANCE_KEY = ("parent_instance_id", "item_id")

_BOOL = BooleanType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ITEM_EVENTS = _build_schema(
    event_id=_LONG,
    activity_id=_LONG,
    section_id=_LONG,
    parent_instance_id=_LONG,
    item_id=_LONG,
    item_name=_TEXT,
    item_position=_INT,
    event_type=_TEXT,
    event_timestamp=_TIME,
    loaded_timestamp=_TIME,
    is_submitted=_INT,
    scorable=_INT,
    time_test_total=_LONG,
    item_scored_response=_INT,
    choice_native_position=_TEXT,
    item_score=_DOUBLE,
    is_reviewed=_INT,
    time_review_total=_LONG,
    time_explanation_total=_LONG,
)

ACTIVITY_EVENTS = _build_schema(
    activity_id=_LONG,
    event_type=_TEXT,
    event_timestamp=_TIME,
    section_id=_LONG,
    section_title=_TEXT,
)

RESPONSES = _build_schema(
    student_id=_LONG,
    activity_id=_LONG,
    source_system=_TEXT,
    history_db_id=_TEXT,
    item_position=_INT,
    section_title=_TEXT,
    item_section_position=_INT,
    content_item_id=_LONG,
    content_item_name=_TEXT,
    interaction_type=_TEXT,
    milliseconds_used=_LONG,
    is_scored=_INT,
    scored_response=_INT,
    raw_response=_TEXT,
    item_status=_TEXT,
    field_test=_INT,
    item_score=_DOUBLE,
    item_submitted_timestamp=_TIME,
    is_reviewed=_INT,
    milliseconds_review_total=_LONG,
    milliseconds_review_explanation=_LONG,
)

ACTIVITIES = _build_schema(
    activity_id=_LONG,
    student_id=_LONG,
    source_system=_TEXT,
    history_db_id=_TEXT,
    enrollment_id=_LONG,
    template_id=_LONG,
    template_name=_TEXT,
    sequence_title=_TEXT,
    activity_type=_TEXT,
    timestamp_created=_TIME,
    timestamp_completed=_TIME,
    tutor_mode=_BOOL,
    activity_status=_TEXT,
)

EXTRACT_LINES = _build_schema(
    pull_id=_LONG, file_name=_TEXT, line_no=_LONG, line_text=_TEXT
)

ENROLLMENTS = _build_schema(
    enrollment_id=_LONG, person_id=_LONG, product_id=_LONG, transaction_code=_TEXT
)

CONTACTS = _build_schema(person_id=_LONG, list_index=_LONG, email=_TEXT)

PRODUCTS = _build_schema(
    product_id=_LONG, program_id=_LONG, program_short_name=_TEXT, product_subtype=_TEXT
)

CONTENT_INFO = _build_schema(
    content_item_id=_LONG,
    content_item_name=_TEXT,
    source_system=_TEXT,
    content_item_type=_TEXT,
    interaction_tag=_TEXT,
    count_choices=_INT,
    correct_answer=_TEXT,
    max_points=_DOUBLE,
    last_modified=_TIME,
)

ITEM_CATALOGUE = _build_schema(
    item_id=_LONG,
    item_name=_TEXT,
    item_type=_TEXT,
    interaction_type=_TEXT,
    correct_answer=_TEXT,
    max_score=_DOUBLE,
    tag_names=ArrayType(_TEXT),
)

TEST_MAPS = _build_schema(
    template_name=_TEXT,
    section_title=_TEXT,
    num_questions=_LONG,
    response_threshold=_DOUBLE,
    minutes_allowed=_DOUBLE,
    min_items=_LONG,
)

ANALYST_LISTS = _build_schema(
    list_name=_TEXT,
    content_item_name=_TEXT,
    content_item_id=_LONG,
    activity_id=_LONG,
    ordinal=_LONG,
    cutoff_date=_TIME,
)

TABLE_SCHEMAS = {
    "item_events": ITEM_EVENTS,
    "activity_events": ACTIVITY_EVENTS,
    "responses": RESPONSES,
    "activities": ACTIVITIES,
    "extract_lines": EXTRACT_LINES,
    "enrollments": ENROLLMENTS,
    "contacts": CONTACTS,
    "products": PRODUCTS,
    "content_info": CONTENT_INFO,
    "item_catalogue": ITEM_CATALOGUE,
    "test_maps": TEST_MAPS,
    "analyst_lists": ANALYST_LISTS,
}

# File names of the three extracts in a data pull, keyed by table name.
EXTRACT_FILES = {
    "responses": "response_data.tsv",
    "activities": "activity_info.tsv",
    "content_info": "content_info.tsv",
}

CLEANED_RESPONSES = _build_schema(
    student_id=_LONG,
    activity_id=_LONG,
    enrollment_id=_LONG,
    template_id=_LONG,
    template_name=_TEXT,
    timestamp_created=_TIME,
    timestamp_completed=_TIME,
    item_position=_INT,
    item_section_position=_INT,
    content_item_id=_LONG,
    content_item_name=_TEXT,
    milliseconds_used=_LONG,
    max_points=_DOUBLE,
    response=_TEXT,
    item_score=_DOUBLE,
    item_status=_TEXT,
    attempted=_BOOL,
    repeat_omitted=_BOOL,
    orig_response=_TEXT,
    orig_score=_DOUBLE,
    num_questions=_LONG,
    num_attempted=_LONG,
    num_omitted=_LONG,
    raw_correct=_DOUBLE,
    perc_attempted=_DOUBLE,
    p_total=_DOUBLE,
    p_plus=_DOUBLE,
)

# Core columns of cleaned responses, enriched with section-level and student-level scores.
SCORED_RESPONSES = _build_schema(
    student_id=_LONG,
    activity_id=_LONG,
    item_position=_INT,
    section_title=_TEXT,
    content_item_id=_LONG,
    content_item_name=_TEXT,
    item_score=_DOUBLE,
    session_order=_INT,
    num_attempted=_LONG,
    raw_correct=_DOUBLE,
    p_total=_DOUBLE,
    p_plus=_DOUBLE,
    section_num_attempted=_LONG,
    section_num_omitted=_LONG,
    section_num_scored=_LONG,
    section_raw_correct=_DOUBLE,
    section_perc_attempted=_DOUBLE,
    section_p_total=_DOUBLE,
    section_p_plus=_DOUBLE,
    overall_correct=_DOUBLE,
    overall_attempted=_LONG,
    overall_p_total=_DOUBLE,
    overall_p_plus=_DOUBLE,
)

FUNNEL = _build_schema(
    step=_INT,
    stage=_TEXT,
    rule=_TEXT,
    sittings=_LONG,
    students=_LONG,
    item_names=_LONG,
    response_rows=_LONG,
)

SITTING_LENGTHS = _build_schema(
    activity_id=_LONG,
    student_id=_LONG,
    template_name=_TEXT,
    activity_status=_TEXT,
    item_count=_LONG,
)
