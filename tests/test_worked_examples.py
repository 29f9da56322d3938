"""Tests for reports on a small synthetic dataset, with all expected values calculated by hand."""

from datetime import date, datetime

import pytest

from paysift.operators.networks import propagate_fraud_risk
from paysift.plans import detectors, fraud, inputs, profiling, stores
from tests.awkward import make_line, write_tables
from tests.comparing import assert_same_rows

MARCH = datetime(2024, 3, 5)
APRIL = datetime(2024, 4, 5)

# Fields: transaction ID, timestamp, customer, terminal, amount, scenario. The first two payments are fraudulent.
PAYMENTS = [
    (1, MARCH, 7, 1, 100.0, 1),
    (2, APRIL, 7, 2, 200.0, 3),
    (3, MARCH, 8, 1, 10.0, 0),
    (4, MARCH, 8, 2, 10.0, 0),
    (5, MARCH, 8, 2, 10.0, 0),
]
SCORES = [
    (1, 0.2),
    (1, 0.9),
    (2, 0.4),
    (3, 0.6),
    (4, 0.4),
    (5, 0.1),
    (5, None),
    (99, 1.0),
]
# Fields: store, object key relative to processed_data/, size, checksum.
OBJECTS = [
    ("cluster", "r1_a/p.parquet", 10, "x"),
    ("cluster", "r1_a/_SUCCESS", 0, None),
    ("cluster", "r1_b/q.parquet", 20, "y"),
    ("cluster", "r1_b/_SUCCESS", 0, None),
    ("cluster", "r2_a/p.parquet", 30, "z"),
    ("cluster", "r2_a/_SUCCESS", 0, None),
    ("cluster", "r2_b/", 0, None),
    ("published", "r1_a/p.parquet", 10, "x"),
    ("published", "r1_a/_SUCCESS", 0, None),
    ("published", "r1_b/q.parquet", 20, "altered"),
    ("published", "r1_b/_SUCCESS", 0, None),
    ("published", "r0_a/old.parquet", 5, "w"),
]
EXPECTED = {
    detectors.detector_quality: [
        ("m", 1, 1, 1, 2, 0.5, 0.5, 1 / 3, 0.5, 0.5, 0.5, False)
    ],
    detectors.operating_threshold: [("m", 5, 2, 0.9, 1, 0, 0.5)],
    detectors.precision_recall_curve: [
        ("m", 0.9, 1, 0, 1.0, 0.5, 0.0),
        ("m", 0.6, 1, 1, 0.5, 0.5, 1 / 3),
        ("m", 0.4, 2, 2, 0.5, 1.0, 2 / 3),
        ("m", 0.1, 2, 3, 0.4, 1.0, 1.0),
    ],
    detectors.ranking_quality: [("m", 5, 2, 4.5 / 6, (1 + 0.5) / 2)],
    detectors.missed_fraud_loss: [
        ("m", date(2024, 3, 1), 1, 0, 0.0, 0.0, False),
        ("m", date(2024, 4, 1), 1, 1, 200.0, 200.0, False),
    ],
    fraud.fraud_concentration: [
        row
        for pct in (1, 5, 10, 25)
        for row in (
            ("terminal", pct, 1, 1, 0.5, 0.4),
            ("customer", pct, 1, 2, 1.0, 0.4),
        )
    ],
    profiling.fraud_clustering_by_scenario: [
        ("customer", 0, 3, 1, 1.0, 0.5, 2.0),
        ("customer", 1, 1, 1, 0.0, 0.0, None),
        ("customer", 3, 1, 1, 0.0, 0.0, None),
        ("terminal", 0, 3, 2, 2 / 5, 0.5, 0.8),
        ("terminal", 1, 1, 1, 0.0, 0.0, None),
        ("terminal", 3, 1, 1, 0.0, 0.0, None),
    ],
    stores.list_store_folder: [
        (
            f"processed_data/{key}",
            name,
            size,
            {"p.parquet": 2, "q.parquet": 1, "_SUCCESS": 3}[name],
        )
        for _, key, size, _ in OBJECTS[:6]
        for name in key.split("/")[1:]
    ],
    stores.publish_sync_plan: [
        ("processed_data/r1_b/q.parquet", "recopy", 20),
        ("processed_data/r2_a/p.parquet", "copy", 30),
        ("processed_data/r2_a/_SUCCESS", "copy", 0),
        ("processed_data/r0_a/old.parquet", "orphan", 0),
    ],
    stores.run_completeness_audit: [("r1", 2, 0, 1, False), ("r2", 1, 1, 1, False)],
    stores.superseded_snapshot_folders: [("r1", "a", 2, 10)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tables = {
        "payments": [(*payment[:5], 0, payment[5], payment[1]) for payment in PAYMENTS],
        "tx_lines": [
            (
                "a.txt",
                make_line(
                    tx_id, customer=customer, terminal=terminal, scenario=scenario
                ),
            )
            for tx_id, _, customer, terminal, _, scenario in PAYMENTS
        ],
        "tx_scores": [(tx_id, "m", MARCH, score) for tx_id, score in SCORES],
        "tx_files": [("a.txt", 1), ("b.txt", 2), ("c.txt", 3)],
        "store_objects": [
            (f"processed_data/{key}", store, size, MARCH, checksum)
            for store, key, size, checksum in OBJECTS
        ],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_matches_hand_calculated_values(spark, data_dir, report):
    assert_same_rows(report(spark, data_dir), EXPECTED[report])


def test_single_iteration_of_risk_propagation(spark, data_dir):
    assert_same_rows(
        propagate_fraud_risk(inputs.read_payments(spark, data_dir), steps=1),
        [
            ("customer", 7, 1.0, 17 / 24),
            ("customer", 8, 0.0, 7 / 36),
            ("terminal", 1, 0.5, 0.5),
            ("terminal", 2, 1 / 3, 1 / 3),
        ],
    )
