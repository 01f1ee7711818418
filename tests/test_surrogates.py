import json

import numpy as np
import pytest
from pyspark.sql.types import StructType
from flowlens.plans import explanations


def test_equations_of_a_pattern_are_not_shuffled(spark, small):
    # a pattern's equations take far more room than its rows, so they are built where the rows meet
    plan = explanations.lime_tabular(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan.split("Repartition")[0] and plan.count("Repartition") >= 1


def test_flows_meet_by_pattern_without_their_features(spark, small):
    plan = explanations.lime_tabular(spark, small)._jdf.queryExecution().optimizedPlan()
    while "Repartition" not in plan.nodeName():
        plan = plan.children().head()
    assert [field.name for field in _fields(plan)] == ["row_id", "pattern", "class_0", "score_0"]


def _fields(plan):
    return StructType.fromJson(json.loads(plan.schema().json())).fields
