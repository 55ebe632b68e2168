"""Group people into connected components of the case-control match graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from cohort_courier.functions.graphs import CHUNK_ROWS
from cohort_courier.operators.cohort import get_member_roles
from cohort_courier.operators.components import COMPONENT_COLUMNS, with_component
from cohort_courier.operators.lookup import Lookup


def find_connected_groups(
    control_map: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return each cohort member with their group's ID (its smallest person_id), size and case count."""
    edges = control_map.filter("control_person_id IS NOT NULL").selectExpr(
        "CAST(case_person_id AS long) AS one",
        "CAST(control_person_id AS long) AS other",
    )
    labelled = with_component(
        get_member_roles(control_map), "person_id", edges, chunk_rows
    )
    groups = labelled.groupBy(*COMPONENT_COLUMNS).agg(
        F.min("person_id").alias("group_id"),
        count("*").alias("group_size"),
        count_if("is_case").alias("case_count"),
    )
    return (
        Lookup(groups, *COMPONENT_COLUMNS)
        .attach(labelled)
        .drop("is_case", *COMPONENT_COLUMNS)
    )
