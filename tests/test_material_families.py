"""Materials linked by second-site ids, against a plain search from each material."""

import os
from collections import defaultdict

import pytest

from planwise.functions.linked import linked_groups
from planwise.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_families_are_all_that_can_be_reached(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    pils, materials = defaultdict(set), defaultdict(set)
    for r in jobs.PlanningContext(spark, source).src.production_plan().select("material_id", "pil_material_id").distinct().collect():
        if r.material_id is not None:
            pils[r.material_id].update([r.pil_material_id.rstrip(" ")] if r.pil_material_id is not None else [])
            if r.pil_material_id is not None:
                materials[r.pil_material_id.rstrip(" ")].add(r.material_id)
    expected = set()
    for start in pils:
        family, todo = {start}, [start]
        while todo:
            new = {m for p in pils[todo.pop()] for m in materials[p]} - family
            family |= new
            todo += new
        expected.add((start, min(family), len(family), len({p for m in family for p in pils[m]})))
    found = jobs.material_families(spark, source).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected) > 0


def test_chains_and_stars_are_one_group_each(spark):
    links = [(i, i + 1) for i in range(1000)] + [(5000 + i, 7000) for i in range(50)] + [(9000, 9000)]
    found = dict(map(tuple, linked_groups(spark.createDataFrame(links, "a int, b int")).select("node", "root").collect()))
    assert found == dict.fromkeys(range(1001), 0) | dict.fromkeys([*range(5000, 5050), 7000], 5000) | {9000: 9000}
