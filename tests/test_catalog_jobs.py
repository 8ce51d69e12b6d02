"""Test catalog reports and models that SQL cannot express against brute-force implementations."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfstream.plans.catalog import changes, departments, links, packages, quality
from shelfstream.sources.datasets import read_table
from tests import models
from tests.support import assert_same_rows, collect_rows

DIMENSION_COLUMNS = ("lengthInInch", "widthInInch", "heightInInch")


def read_current_items(data) -> dict[str, dict]:
    return models.get_current_items(data.rows("item_rows"))


def is_positive_finite(number: float | None) -> bool:
    return number is not None and 0 < number < math.inf


def test_field_changes(spark, data):
    expected = []
    for item_id, rows in models.group_rows(data.rows("item_rows"), "_id").items():
        history = sorted(rows, key=itemgetter("row_id")) if item_id is not None else []
        for before, after in pairwise(history):
            for name, field_type in models.FIELD_TYPES.items():
                old, new = before[name], after[name]
                if old != new and repr(old) != repr(new):
                    values = (
                        (old, new, None, None)
                        if field_type is str
                        else (None, None, old, new)
                    )
                    change_key = {
                        "row_id": after["row_id"],
                        "field": name,
                        "_id": item_id,
                    }
                    column_values = zip(
                        ("old_text", "new_text", "old_number", "new_number"), values
                    )
                    expected.append(
                        {
                            **change_key,
                            "previous_row_id": before["row_id"],
                            **dict(column_values),
                        }
                    )
    assert_same_rows(changes.capture_field_changes(spark, data.path), expected)


def test_suggests_closest_sku_for_dangling_references(spark, data):
    items = read_current_items(data)
    skus = {item["SKU"] for item in items.values() if item["SKU"]}

    def find_closest_sku(reference: str) -> dict:
        characters = set(reference.lower())
        candidates = [sku for sku in skus if len(characters ^ set(sku.lower())) <= 2]
        scored_candidates = [
            (models.edit_distance(reference.lower(), sku.lower()), sku)
            for sku in candidates
        ]
        edits, sku = min(
            (pair for pair in scored_candidates if pair[0] <= 1), default=(None, None)
        )
        return {"suggested_sku": sku, "edits": edits}

    expected = []
    for item_id, item in items.items():
        references_by_field = {
            n: models.split_entries(item[n])
            for n in ("GroupedProducts", "Upsells", "CrossSells")
        }
        for field, references in {
            "Parent": [item["Parent"]],
            **references_by_field,
        }.items():
            for reference in set(references) - skus - {None, ""}:
                expected.append(
                    dict(
                        _id=item_id,
                        field=field,
                        reference=reference,
                        **find_closest_sku(reference),
                    )
                )
    assert_same_rows(quality.repair_dangling_references(spark, data.path), expected)


def test_expands_grouped_products_transitively(spark, data):
    members_by_group = models.resolve_sku_references(
        read_current_items(data), "GroupedProducts"
    )
    depths_by_group = {
        item_id: models.distances(members_by_group, item_id)
        for item_id in members_by_group
    }
    expected = [
        {
            "group_id": group,
            "member_id": member,
            "depth": depth,
            "is_leaf": not members_by_group[member],
            "leads_back": group in depths_by_group[member],
        }
        for group in members_by_group
        for member, depth in depths_by_group[group].items()
        if depth
    ]
    assert_same_rows(links.expand_grouped_products(spark, data.path), expected)


def test_substitutes_are_the_nearest_available_items(spark, data):
    items = read_current_items(data)
    upsells = models.resolve_sku_references(items, "Upsells")
    available_ids = {
        key
        for key, item in items.items()
        if item["InStock"] == item["isPublished"] == 1
    }
    expected = []
    for item_id in (key for key, item in items.items() if item["InStock"] == 0):
        reachable = models.distances(upsells, item_id).items()
        candidates = [
            (distance, key) for key, distance in reachable if key in available_ids
        ]
        hops, substitute_id = min(candidates, default=(None, None))
        expected.append({"_id": item_id, "substitute_id": substitute_id, "hops": hops})
    assert_same_rows(links.find_in_stock_substitutes(spark, data.path), expected)


def test_link_scores_match_pagerank(spark, data):
    links_by_item = models.resolve_sku_references(
        read_current_items(data), "Upsells", "CrossSells"
    )
    outgoing = {item: targets - {item} for item, targets in links_by_item.items()}
    incoming = defaultdict(list)
    for item, targets in outgoing.items():
        for target in targets:
            incoming[target].append(item)
    scores = {item: 1 / len(outgoing) for item in outgoing}
    for _ in range(20):
        dangling_mass = sum(scores[item] for item in outgoing if not outgoing[item])
        scores = {
            item: (0.15 + 0.85 * dangling_mass) / len(outgoing)
            + 0.85
            * sum(scores[source] / len(outgoing[source]) for source in incoming[item])
            for item in outgoing
        }
    expected = [
        {
            "_id": i,
            "in_links": len(incoming[i]),
            "out_links": len(outgoing[i]),
            "score": scores[i],
        }
        for i in outgoing
    ]
    assert_same_rows(links.rank_linked_items(spark, data.path), expected)


def test_identities_are_connected_components_of_shared_skus(spark, data):
    neighbors = defaultdict(set)
    ids = {row["_id"] for row in data.rows("item_rows")} - {None}
    for row in data.rows("item_rows"):
        if row["_id"] is not None and (sku := (row["SKU"] or "").strip(" ").lower()):
            neighbors["id", row["_id"]].add(("sku", sku))
            neighbors["sku", sku].add(("id", row["_id"]))
    expected = []
    for item_id in ids:
        component = models.distances(neighbors, ("id", item_id))
        member_ids = [name for node_type, name in component if node_type == "id"]
        counts = {
            "id_count": len(member_ids),
            "sku_count": len(component) - len(member_ids),
        }
        expected.append({"_id": item_id, "identity_id": min(member_ids), **counts})
    assert_same_rows(links.trace_item_identities(spark, data.path), expected)


def test_weights_are_predicted_by_least_squares(spark, data):
    measured_items = [
        item
        for item in read_current_items(data).values()
        if all(is_positive_finite(item[s]) for s in DIMENSION_COLUMNS)
    ]
    training_items = [
        item for item in measured_items if is_positive_finite(item["weightInLbs"])
    ]

    def build_features(item: dict) -> list[float]:
        return [1, *(math.log(item[side]) for side in DIMENSION_COLUMNS)]

    design_matrix = np.reshape(
        [build_features(item) for item in training_items], (-1, 4)
    )
    coefficients = np.linalg.lstsq(
        design_matrix, np.log([item["weightInLbs"] for item in training_items])
    )[0]
    expected = []
    for item in measured_items:
        imputed = not is_positive_finite(item["weightInLbs"])
        predicted_lbs = math.exp(coefficients @ build_features(item))
        shipping_lbs = predicted_lbs if imputed else item["weightInLbs"]
        weights = {"predicted_lbs": predicted_lbs, "shipping_lbs": shipping_lbs}
        expected.append({"_id": item["_id"], "imputed": imputed, **weights})
    assert_same_rows(packages.impute_shipping_weight(spark, data.path), expected)


def test_predictions_are_null_without_valid_training_weights(spark, odd):
    items_df = read_table(spark, odd.path, "item_rows").withColumn(
        "weightInLbs", F.lit(-1.0)
    )
    weights_df = packages.estimate_shipping_weights(items_df).drop("_id").distinct()
    assert collect_rows(weights_df) == [
        {"imputed": True, "predicted_lbs": None, "shipping_lbs": None}
    ]


def get_points_and_centers(assignments: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    sides = ("long", "middle", "short")
    points = np.log([[row[f"{side}_side"] for side in sides] for row in assignments])
    centers = np.array(
        [[row[f"center_{side}"] for side in sides] for row in assignments]
    )
    return points.reshape(-1, 3), centers.reshape(-1, 3)


def test_assigns_packages_to_nearest_cluster_center(spark, data):
    assignments = collect_rows(packages.cluster_package_sizes(spark, data.path))
    assert {
        r["_id"]: [r["long_side"], r["middle_side"], r["short_side"]]
        for r in assignments
    } == {
        key: sorted((item[side] for side in DIMENSION_COLUMNS), reverse=True)
        for key, item in read_current_items(data).items()
        if all(is_positive_finite(item[side]) for side in DIMENSION_COLUMNS)
    }
    points, centers = get_points_and_centers(assignments)
    clusters = {
        (row["size_class"], *center) for row, center in zip(assignments, centers)
    }
    expected_cluster_count = min(8, len(np.unique(points, axis=0)))
    assert sorted(size_class for size_class, *_ in clusters) == list(
        range(expected_cluster_count)
    )
    for _, *center in clusters:
        assert all(
            ((points - centers) ** 2).sum(1) <= ((points - center) ** 2).sum(1) + 1e-12
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_size_classes_explain_most_of_the_variance(spark, data_root, scale):
    assignments = collect_rows(
        packages.cluster_package_sizes(spark, str(data_root / scale))
    )
    points, centers = get_points_and_centers(assignments)
    assert ((points - centers) ** 2).sum() <= 0.15 * (
        (points - points.mean(0)) ** 2
    ).sum()


@pytest.mark.parametrize("sizes", [1, 8, 9, 12])
def test_size_class_count_is_capped_by_distinct_sizes(spark, sizes):
    dimension_exprs = [f"pow(10, id % {sizes}) AS {side}" for side in DIMENSION_COLUMNS]
    items_df = spark.range(50).selectExpr(
        "string(id) _id", "id row_id", "1D weightInLbs", *dimension_exprs
    )
    assert packages.assign_size_classes(items_df).select(
        "size_class"
    ).distinct().count() == min(sizes, 8)


def test_extreme_outliers_do_not_reduce_size_class_count(spark):
    length_expr = "CASE id WHEN 0 THEN 1e300 WHEN 1 THEN 1e9 ELSE 1 + id / 1000 END AS lengthInInch"
    constant_exprs = (
        f"1D AS {name}" for name in ("weightInLbs", "widthInInch", "heightInInch")
    )
    items_df = spark.range(40).selectExpr(
        "string(id) AS _id", "id AS row_id", length_expr, *constant_exprs
    )
    assert (
        packages.assign_size_classes(items_df).select("size_class").distinct().count()
        == 8
    )


def test_every_product_gets_a_role_and_a_department_seen_in_training(spark, data):
    expected = []
    for key, item in read_current_items(data).items():
        department = re.split("[>,]", item["Categories"] or "")[0].strip(" ") or None
        role = "train" if item["row_id"] % 5 else "holdout"
        if item["Parent"] is None:
            role = role if department else "unlabeled"
            expected.append({"_id": key, "role": role, "department": department})
    predictions_df = departments.predict_item_department(spark, data.path)
    assert_same_rows(predictions_df.select("_id", "role", "department"), expected)
    training_labels = {row["department"] for row in expected if row["role"] == "train"}
    for row in collect_rows(predictions_df):
        assert row["predicted"] in training_labels and 0 <= row["confidence"] <= 1


@pytest.mark.parametrize("scale, required", [("sf0.01", 0.88), ("sf0.1", 0.94)])
def test_department_holdout_accuracy_meets_threshold(
    spark, data_root, tmp_path, scale, required
):
    predictions_df = departments.predict_item_department(
        spark, str(data_root / scale), str(tmp_path)
    )
    accuracy = spark.read.parquet(f"{tmp_path}/accuracy").first().accuracy
    holdout = collect_rows(predictions_df.filter("role = 'holdout'"))
    assert accuracy == pytest.approx(
        np.mean([r["predicted"] == r["department"] for r in holdout])
    )
    assert accuracy >= required


def test_holdout_labels_do_not_leak_into_training(spark, shop):
    items_df = read_table(spark, shop.path, "item_rows")
    relabeled_df = items_df.withColumn(
        "Categories", F.expr("IF(row_id % 5 = 0, 'Other', Categories)")
    )
    before_df, after_df = (
        departments.predict_departments(df).select("_id", "predicted", "confidence")
        for df in (items_df, relabeled_df)
    )
    assert_same_rows(after_df, collect_rows(before_df))


def test_raises_when_max_departments_is_exceeded(spark, shop):
    with pytest.raises(ValueError, match="max_departments"):
        departments.predict_item_department(spark, shop.path, max_departments=1)
