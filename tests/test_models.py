"""Test that the models outperform naive baselines on held-out rows, which are excluded from training."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.models.circuit_return import predict_returns
from pitwall.models.finding_severity import predict_severities
from pitwall.models.position import (
    impute_missing_values,
    predict_altitudes,
    predict_countries,
)
from pitwall.models.regions import learn_regions
from pitwall.plans.geography import get_circuit_positions
from pitwall.queries import models
from pitwall.sources.snapshot import load_table
from tests.comparison import to_multiset, to_tuples
from tests.rows import make_df, make_records, make_report_json, result
from tests.sphere import pairwise_distances_km, to_unit_vectors


def test_region_clusters_are_compact_converged_and_deterministic(spark, sample_dir):
    circuits = load_table(spark, sample_dir, "circuits")
    regions = models.circuit_regions(spark, sample_dir)
    rows = regions.join(
        get_circuit_positions(circuits), "circuit_id", "full"
    ).toPandas()
    centroids = (
        rows[["region_no", "centre_latitude", "centre_longitude"]]
        .drop_duplicates()
        .sort_values("region_no")
    )
    assert centroids.pop("region_no").tolist() == list(range(12))

    points = to_unit_vectors(rows[["latitude", "longitude"]])
    distances = pairwise_distances_km(points, to_unit_vectors(centroids))
    assigned_distances = distances[range(len(rows)), rows.region_no]
    means = np.stack(
        [points[rows.region_no == region_no].mean(axis=0) for region_no in range(12)]
    )
    assert assigned_distances == pytest.approx(distances.min(axis=1), abs=1)
    assert (
        pairwise_distances_km(means, to_unit_vectors(centroids)).diagonal().max() <= 100
    )
    assert (
        assigned_distances.mean()
        <= pairwise_distances_km(points, points.mean(axis=0, keepdims=True)).mean() / 4
    )
    assert to_multiset(learn_regions(circuits.repartition(5))) == to_multiset(regions)


def test_region_count_is_capped_by_distinct_positions(spark):
    rows = [
        (1, 10.0, 10.0),
        (2, 10.0, 10.0),
        (3, 10.01, 10.0),
        (4, -50.0, 180.0),
        (5, None, 1.0),
        (None, 1.0, 1.0),
    ]
    regions = learn_regions(
        make_df(spark, "circuits", make_records("circuit_id latitude longitude", *rows))
    )
    assert to_multiset(regions.drop("region_no")) == to_multiset(rows[:4])
    assert {region_no for (region_no,) in to_tuples(regions.select("region_no"))} == {
        0,
        1,
        2,
    }


@pytest.fixture
def two_towns(spark):
    """A low-altitude cluster spanning the antimeridian, a high-altitude cluster, and unlabelled and invalid rows."""
    low = [(i, -17.0, (179.99, -179.99)[i % 2], 10, "Fiji") for i in range(40)]
    high = [(100 + i, -13.5 + i / 1000, -72.0, 3400, "Perú") for i in range(40)]
    unlabelled = [
        (200, -17.0, 180.0, None, None),
        (201, -13.48, -72.0, None, None),
        (202, 90.0, 0.0, None, None),
    ]
    invalid = [
        (None, -17.0, 180.0, 9000, "?"),
        (300, float("nan"), 1.0, 9000, "?"),
        (301, 91.0, None, 9000, "?"),
    ]
    rows = [*low, *low[:5], *high, *unlabelled, *invalid]
    return make_df(
        spark,
        "circuits",
        make_records("circuit_id latitude longitude altitude country", *rows),
    )


def test_held_out_predictions_match_nearby_circuits(two_towns):
    altitudes = predict_altitudes(two_towns).where("held_out").toPandas()
    assert altitudes.predicted_altitude.tolist() == pytest.approx(
        altitudes.altitude.tolist(), abs=1
    )
    assert set(zip(altitudes.altitude, altitudes.predicted_category)) == {
        (10, "Baja"),
        (3400, "Alta"),
    }
    countries = (
        predict_countries(two_towns)
        .where("held_out")
        .select("country", "predicted_country")
    )
    assert set(to_tuples(countries)) == {("Fiji", "Fiji"), ("Perú", "Perú")}


def test_imputation_covers_all_valid_positions_including_outliers(two_towns):
    imputed = {row[0]: row[1:] for row in to_tuples(impute_missing_values(two_towns))}
    assert len(imputed) == 83 and imputed[0] == (10, False, "Fiji", False)
    assert (imputed[200], imputed[201]) == (
        (10, True, "Fiji", True),
        (3400, True, "Perú", True),
    )
    assert 10 <= imputed[202][0] <= 3400 and imputed[202][2] in ("Fiji", "Perú")


def test_altitude_model_beats_median_baseline_on_held_out_circuits(spark, sample_dir):
    rows = models.predict_altitude(spark, sample_dir).toPandas()
    holdout = rows[rows.held_out]
    median = rows[~rows.held_out].altitude.median()
    assert rows.circuit_id.is_unique and np.isfinite(rows.predicted_altitude).all()
    assert holdout.altitude.notna().all() and len(
        holdout
    ) / rows.altitude.count() == pytest.approx(0.2, abs=0.05)
    assert (holdout.altitude - holdout.predicted_altitude).abs().mean() <= 0.75 * (
        holdout.altitude - median
    ).abs().mean()


def test_country_model_meets_accuracy_threshold_on_held_out_circuits(spark, sample_dir):
    rows = models.predict_country(spark, sample_dir).toPandas()
    assert rows.circuit_id.is_unique and set(rows.predicted_country) <= set(
        rows[~rows.held_out].country.dropna()
    )
    assert (rows.country == rows.predicted_country)[rows.held_out].mean() >= 0.75


@pytest.mark.usefixtures("foreign_settings")
@pytest.mark.parametrize(
    ("predict", "label", "wrong"),
    [(predict_altitudes, "altitude", 5000), (predict_countries, "country", "Atlantis")],
)
def test_held_out_labels_do_not_affect_predictions(
    spark, awkward_dir, predict, label, wrong
):
    circuits = load_table(spark, awkward_dir, "circuits").withColumn(
        "circuit_id", F.xxhash64("circuit_id", "url", "name")
    )
    baseline = predict(circuits)
    holdout_ids = [
        circuit_id
        for (circuit_id,) in to_tuples(baseline.where("held_out").select("circuit_id"))
    ]
    corrupted = F.when(F.col("circuit_id").isin(holdout_ids), wrong).otherwise(
        F.col(label)
    )
    assert (
        holdout_ids
        and baseline.dropna(subset=f"predicted_{label}").count()
        == get_circuit_positions(circuits).count()
    )
    assert to_multiset(
        predict(circuits.withColumn(label, corrupted)).drop(label)
    ) == to_multiset(baseline.drop(label))


def test_imputation_preserves_known_values_and_approximates_masked_values(
    spark, sample_dir
):
    circuits = load_table(spark, sample_dir, "circuits")
    labelled = get_circuit_positions(
        circuits, F.max("altitude").alias("altitude"), F.min("country").alias("country")
    ).dropna()
    masked = {
        name: F.when(F.hash("circuit_id", F.lit(name)) < 2**30, F.col(name))
        for name in ("altitude", "country")
    }
    rows = (
        impute_missing_values(labelled.withColumns(masked))
        .toPandas()
        .set_index("circuit_id")
        .sort_index()
    )
    expected = labelled.toPandas().set_index("circuit_id").sort_index()
    abs_error = (rows.altitude - expected.altitude).abs()
    is_correct = rows.country == expected.country
    assert rows.notna().all(axis=None)
    assert (abs_error[~rows.altitude_is_guess] == 0).all() and is_correct[
        ~rows.country_is_guess
    ].all()
    assert (
        abs_error[rows.altitude_is_guess].mean()
        <= 0.75 * (expected.altitude - expected.altitude.median()).abs().mean()
    )
    assert is_correct[rows.country_is_guess].mean() >= 0.75


def test_returning_hosts_score_higher_without_lookahead_bias(spark, sample_dir):
    races = load_table(spark, sample_dir, "races")
    key = ["circuit_id", "race_year"]
    rows = (
        models.predict_circuit_return(spark, sample_dir)
        .toPandas()
        .set_index(key)
        .sort_index()
    )
    race_counts = to_multiset(races.select(*key).dropna())
    assert rows.race_count.to_dict() == {
        pair: count for pair, count in race_counts.items() if 2020 <= pair[1] <= 2025
    }
    assert rows.hosts_next.tolist() == [
        (circuit, year + 1) in race_counts for circuit, year in rows.index
    ]

    scores = rows.return_probability.to_numpy()
    margins = scores[rows.hosts_next][:, None] - scores[~rows.hosts_next]
    assert (np.sign(margins).mean() + 1) / 2 >= 0.62

    as_of_2020 = (
        predict_returns(races.where("race_year <= 2020"), 2020, 2025)
        .toPandas()
        .set_index(key)
        .return_probability
    )
    assert as_of_2020.tolist() == pytest.approx(
        rows.return_probability[as_of_2020.index].tolist(), abs=1e-6
    )


def test_predicts_return_for_regular_hosts_but_not_one_off_hosts(spark):
    regulars = [(circuit, year) for circuit in range(5) for year in range(2010, 2023)]
    one_offs = [(10 * year + i, year) for year in range(2010, 2023) for i in range(5)]
    edge_cases = [(None, 2020), (1, None), (1, 2020), (2, 0), (3, 9999), (4, -(2**31))]
    races = make_df(
        spark,
        "races",
        make_records("circuit_id race_year", *regulars, *one_offs, *edge_cases),
    )
    rows = to_tuples(predict_returns(races, 2020, 2021))
    assert len(rows) == 20
    for circuit, year, race_count, hosts_next, probability in rows:
        assert race_count == 1 + ((circuit, year) == (1, 2020))
        assert hosts_next == (circuit < 5) == (probability > 0.5)


def test_predicts_severity_from_message_for_held_out_and_unranked_findings(spark):
    messages = {"critical": "Remote TAKEOVER in", "low": "Tidy up"}
    ranked = [
        result(severity, "R", f"{text} file_{i}")
        for severity, text in messages.items()
        for i in range(40)
    ]
    unranked = [
        result("7.5", "R", "🔥 " * 5000 + "remote takeover"),
        result(None, None, None),
        None,
    ]
    files = make_df(
        spark,
        "scan_reports",
        [
            {
                "file_path": "a.sarif",
                "content": make_report_json(*ranked, *ranked, *unranked),
            }
        ],
    )
    rows = predict_severities(files).toPandas()
    assert len(rows) == 82 and rows.predicted_severity.notna().all()
    assert (
        rows.held_out.any()
        and (rows.severity == rows.predicted_severity)[rows.held_out].all()
    )
    assert rows[rows.message.str.startswith("🔥")].predicted_severity.tolist() == [
        "CRITICAL"
    ]


def test_severity_model_beats_majority_class_baseline_on_held_out_findings(
    spark, sample_dir
):
    rows = models.predict_finding_severity(spark, sample_dir).toPandas()
    holdout = rows[rows.held_out]
    assert not rows.duplicated(["rule_id", "message"]).any()
    assert set(rows.predicted_severity) <= {"LOW", "MEDIUM", "HIGH", "CRITICAL"}
    assert (
        holdout.severity == holdout.predicted_severity
    ).mean() >= holdout.severity.value_counts(normalize=True).max() + 0.15


def test_held_out_severities_do_not_leak_into_training(spark):
    def predict(get_severity):
        content = make_report_json(
            *(result(get_severity(f"R{i}"), f"R{i}", "") for i in range(40)),
            result("note", "", "?"),
        )
        return predict_severities(
            make_df(
                spark, "scan_reports", [{"file_path": "a.sarif", "content": content}]
            )
        )

    holdout_rules = {
        rule
        for (rule,) in to_tuples(
            predict(lambda rule: "low").where("held_out").select("rule_id")
        )
    }
    corrupted = predict(lambda rule: "critical" if rule in holdout_rules else "low")
    assert holdout_rules and to_multiset(corrupted.select("predicted_severity")) == {
        ("LOW",): 41
    }


@pytest.mark.parametrize(
    "query",
    [
        models.circuit_regions,
        models.predict_altitude,
        models.predict_country,
        models.predict_circuit_return,
        models.predict_finding_severity,
    ],
)
def test_empty_training_data_returns_no_rows(spark, empty_dir, query):
    assert to_tuples(query(spark, empty_dir)) == []
