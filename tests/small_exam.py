"""A synthetic exam of eight one-point questions, used to build complete test datasets."""

from __future__ import annotations

from collections.abc import Iterable

from tests.builders import NOON

ITEMS = range(8)
PROGRAMS = {1: "NURSING", 2: "DENTAL", 3: "a/b"}


def sitting(student_id: int, activity_id: int, **changes) -> dict:
    """Build a completed sitting that passes all cleaning rules by default."""
    return {
        "student_id": student_id,
        "activity_id": activity_id,
        "source_system": "platform",
        "history_db_id": "200",
        "enrollment_id": 1,
        "template_id": 1,
        "template_name": "form",
        "timestamp_created": NOON,
        "timestamp_completed": NOON,
        "activity_status": "completed",
        **changes,
    }


def answers(activity: dict, items: Iterable[int] = ITEMS, **changes) -> list[dict]:
    """Build correct responses to ``items`` with valid timings, positioned in reverse name order."""
    return [
        {
            **{
                key: activity[key]
                for key in ("student_id", "activity_id", "history_db_id")
            },
            "item_position": len(ITEMS) - item,
            "item_section_position": len(ITEMS) - item,
            "content_item_id": item,
            "content_item_name": f"Q{item}",
            "interaction_type": "order-interaction" if item == 0 else "multiple-select",
            "milliseconds_used": 9000,
            "is_scored": 1,
            "raw_response": "b, a",
            "item_status": "responded",
            "item_score": 1.0,
            **changes,
        }
        for item in items
    ]


def make_exam_tables(
    sittings: Iterable[dict], responses: Iterable[dict]
) -> dict[str, list[dict]]:
    """Build rows for all cleaning input tables. Enrollment n maps to program n of ``PROGRAMS``."""
    item_metadata = {
        "interaction_tag": "multiple-select",
        "correct_answer": "1,2",
        "count_choices": 4,
    }
    return {
        "activities": list(sittings),
        "responses": list(responses),
        "content_info": [
            {"content_item_id": n, "content_item_name": f"Q{n}", **item_metadata}
            for n in ITEMS
        ],
        "item_catalogue": [
            {"item_id": n, "item_name": f"Q{n}", "max_score": 1.0} for n in ITEMS
        ],
        "enrollments": [
            {"enrollment_id": n, "person_id": n, "product_id": n} for n in PROGRAMS
        ],
        "products": [
            {"product_id": n, "program_short_name": name}
            for n, name in PROGRAMS.items()
        ],
        "contacts": [
            {"person_id": n, "list_index": 0, "email": "x@example.org"}
            for n in PROGRAMS
        ],
    }
