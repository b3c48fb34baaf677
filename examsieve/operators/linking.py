"""Use connected components to link a person's accounts and to group forms that share items."""

from __future__ import annotations

from pyspark.sql import DataFrame

from examsieve.operators.components import connected_components
from examsieve.operators.grouping import attach, stack, summarize, filter_not_null
from examsieve.schemas import ITEM_KEY
from examsieve.sources.scratch import stage


def group_linked_accounts(
    activities: DataFrame, enrollments: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Group student ids linked transitively by shared enrollments, buyers or email addresses.

    ``group_id`` is the minimum student id in the group.
    """
    # Prefix node ids by type to avoid collisions between students, enrollments, people and emails.
    student_node = "concat('s', student_id)"
    person_node = "concat('p', person_id)"
    enrollment_node = "concat('e', if(enrollment_id = 0, NULL, enrollment_id))"
    email_node = "concat('m', if(email = '', NULL, lower(email)))"
    edges = stack(
        [
            activities.selectExpr(
                f"{student_node} AS a",
                f"coalesce({enrollment_node}, {student_node}) AS b",
            ),
            enrollments.selectExpr(f"{enrollment_node} AS a", f"{person_node} AS b"),
            contacts.selectExpr(f"{person_node} AS a", f"{email_node} AS b"),
        ]
    )
    nodes = connected_components(filter_not_null(edges, ["a", "b"]))
    students = nodes.filter("startswith(node, 's')").selectExpr(
        "try_cast(substr(node, 2) AS BIGINT) AS student_id", "component"
    )
    groups = summarize(
        students, ["component"], group_id="min(student_id)", group_size="count(*)"
    )
    return attach(students, groups, ["component"], match_nulls=True).drop("component")


def group_linked_forms(responses: DataFrame, activities: DataFrame) -> DataFrame:
    """Group forms linked transitively by shared items, based on completed sittings.

    ``anchor_items`` counts the items of a form that also appear in another form.
    """
    completed = activities.filter("lower(activity_status) = 'completed'")
    forms = filter_not_null(completed, ["template_name"]).selectExpr(
        "activity_id", "template_name"
    )
    answered = filter_not_null(responses, ["raw_response", *ITEM_KEY])
    form_items = attach(answered, forms.distinct(), ["activity_id"]).selectExpr(
        "template_name", "lower(content_item_name) AS content_item_name"
    )
    # Link each form to the item's first form, which connects them without generating every pair.
    # Each window partition contains only the distinct forms of one item.
    form_items = form_items.distinct().selectExpr(
        "template_name",
        "min(template_name) OVER (PARTITION BY content_item_name) AS first_form",
        "count(*) OVER (PARTITION BY content_item_name) > 1 AS is_anchor",
    )
    edges = summarize(
        form_items,
        ["template_name", "first_form"],
        items="count(*)",
        anchors="count_if(is_anchor)",
    )
    edges = stage(edges, "form-links")
    nodes = connected_components(
        edges.selectExpr("template_name AS a", "first_form AS b")
    )
    groups = summarize(
        nodes, ["component"], group_name="min(node)", group_size="count(*)"
    )
    item_counts = summarize(
        edges, ["template_name"], item_count="sum(items)", anchor_items="sum(anchors)"
    )
    form_groups = attach(nodes, groups, ["component"], match_nulls=True).drop(
        "component"
    )
    return form_groups.withColumnRenamed("node", "template_name").join(
        item_counts, "template_name"
    )
