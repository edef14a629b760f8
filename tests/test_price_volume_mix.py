"""Effects on net sales, added up material by material."""

import os
from collections import defaultdict

import pytest

from planwise.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_effects_explain_the_whole_change(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    level = {r.material.rstrip(" "): r.product_hierarchy_level_1 for r in jobs.PlanningContext(spark, source).src.material_master().collect()}
    sold = defaultdict(lambda: [0.0] * 4)
    for r in jobs.sales_actual_pivot(spark, source).collect():
        back = 12 * (2025 - r.fiscal_year) + 6 - r.fiscal_period
        if 1 <= back <= 24:
            for k, amount in enumerate((r.units, r.sales)):
                sold[r.material_id][2 * (back <= 12) + k] += float(amount or 0)
    groups = defaultdict(list)
    for material, sums in sold.items():
        groups[level.get(material)].append(sums)
    found = {r.product_hierarchy_level_1: r for r in jobs.price_volume_mix(spark, source).collect()}
    assert found.keys() == groups.keys()
    for name, rows in groups.items():
        both = [r for r in rows if r[0] > 0 and r[2] > 0]
        before, now, worth = (sum(r[k] for r in both) for k in (0, 2, 1))
        price = sum(u1 * (s1 / u1 - s0 / u0) for u0, s0, u1, s1 in both)
        volume = (now - before) * worth / before if both else 0
        mix = sum((u1 - u0) * s0 / u0 for u0, s0, u1, s1 in both) - volume
        other = sum(r[3] - r[1] for r in rows if r not in both)
        got = found[name]
        effects = [got.price_effect, got.volume_effect, got.mix_effect, got.assortment_effect]
        assert effects == pytest.approx([price, volume, mix, other], abs=0.02)
        assert sum(effects) == pytest.approx(float(got.sales_now - got.sales_before), abs=0.03)
        assert float(got.sales_now) == pytest.approx(sum(r[3] for r in rows))
