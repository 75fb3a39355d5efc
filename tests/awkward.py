"""Small synthetic test tables with a high density of edge cases.

They cover nulls, NaN, zero divisors, negative zeros, frequent ties, values exactly
on thresholds, duplicate rows and a skewed key that accounts for a third of the rows.
"""

import numpy as np
import pyarrow as pa

from ebbwatch.sources.schemas import SNAPSHOT_COLUMNS

NAN = float("nan")
MINUTE_MICROS = 60_000_000
DAY_MICROS = 1_440 * MINUTE_MICROS
BASE_TIMESTAMP_MICROS = 19_723 * DAY_MICROS
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
TERMS_TYPE = pa.list_(pa.struct([("feature", pa.string()), ("weight", pa.float64())]))
NODES_TYPE = pa.list_(
    pa.struct(
        [
            ("tree", pa.int32()),
            ("node", pa.int32()),
            ("feature", pa.string()),
            ("threshold", pa.float64()),
            ("leaf", pa.float64()),
            ("cover", pa.int64()),
        ]
    )
)
AREAS = ["NORTH"] * 6 + [
    "north",
    " NORTH",
    "",
    "Öst",
    "unknown",
    "𝔸",
    "ﬁ",
    "SOUTH",
    None,
]


class _RandomDataGenerator:
    def __init__(self, seed, size):
        self.generator = np.random.default_rng(seed)
        self.size = size

    def pick(self, options, dtype=None):
        return pa.array(
            [options[i] for i in self.generator.integers(len(options), size=self.size)],
            dtype,
        )

    def amounts(self, scale, digits=1):
        values = np.round(self.generator.exponential(scale, self.size), digits).tolist()
        edge_values = self.pick([None, NAN, -1.0, 0.0, -0.0], pa.float64()).to_pylist()
        edge_mask = self.generator.random(self.size) < 0.2
        return pa.array(
            [
                e if m else v
                for v, e, m in zip(values, edge_values, edge_mask, strict=True)
            ],
            pa.float64(),
        )

    def counts(self, max_count):
        return self.pick([None, -1, 0, *range(max_count + 1)], pa.int32())

    def customers(self, n_customers, anonymous=False):
        return self.pick(
            [7] * (n_customers // 2)
            + list(range(n_customers))
            + [None] * (2 * anonymous),
            pa.int64(),
        )

    def with_copies(self, table):
        duplicate_indices = self.generator.integers(self.size, size=self.size // 5)
        return table.take(
            self.generator.permutation(
                np.concatenate([np.arange(self.size), duplicate_indices])
            )
        )


def _make_subscribers():
    gen = _RandomDataGenerator(1, 301)
    factories_by_type = {
        "double": lambda: gen.amounts(40),
        "int": lambda: gen.counts(4),
        "string": lambda: gen.pick(["Yes", "No", "No", "yes", "", None]),
        "bigint": lambda: pa.array(gen.generator.permutation(gen.size) - 5),
    }
    columns = {name: factories_by_type[dtype]() for name, dtype, _ in SNAPSHOT_COLUMNS}
    return pa.table(
        columns
        | {
            "churndep": gen.pick(
                ["Yes", " yes ", "TRUE", "1", "Y", "yes\t", "No", "No", "0", "?", None]
            ),
            "mou": gen.amounts(900, 0),
            "months": gen.counts(70),
            "eqpdays": gen.counts(900),
            "madecall": gen.pick([0, 0, 1, None], pa.int32()),
            "refs": gen.pick([3], pa.int32()),
            "lor": gen.pick([None], pa.int32()),
            "hnd_price": gen.pick(
                ["29", " 59 ", "149.99", "$99", "NaN", "Unknown", "1d", "", None]
            ),
            "area": gen.pick(AREAS),
            "marital": gen.pick(["M", "m", "S.", "`U`", "", None]),
            "occup": gen.pick(list("abcdefgh")),
            "dwlltype": gen.pick(list("abcdefghi")),
            "days_to_churn": gen.pick(
                [None] * 9 + [-3, 0, 1, 30, 31, 60, 90, 91, 180, 400, 730, 731],
                pa.int32(),
            ),
        }
    )


def _make_scored_cohorts():
    gen = _RandomDataGenerator(2, 900)
    cohort = np.repeat([0, -1, 1, 3, 4, 5, 6], [301, 100, 200, 200, 1, 58, 40])
    continuous_scores = np.clip(
        gen.generator.beta(2, 7, gen.size) + 0.2 * (cohort == 3), 0, 1
    )
    tied_scores = gen.pick([0.0, 0.1, 0.12, 0.2, 0.2, 0.2, 0.3, 0.5, 1.0]).to_numpy()
    score = np.where(
        gen.generator.random(gen.size) < 0.4, tied_scores, continuous_scores
    )
    label = (gen.generator.random(gen.size) < score) | (cohort == 5)
    null_label_mask = (gen.generator.random(gen.size) < 0.1) | (cohort == 6)
    drift = 1 + (cohort >= 3)
    table = pa.table(
        {
            "score_id": gen.generator.permutation(gen.size) + 2**53,
            "customerid": gen.customers(400),
            "cohort": pa.array(cohort, pa.int32()),
            "scored_at": pa.array(
                BASE_TIMESTAMP_MICROS
                + (30 * cohort + gen.generator.integers(2, size=gen.size)) * DAY_MICROS,
                TIMESTAMP_TYPE,
            ),
            "area": gen.pick(AREAS + [f"rare{number}" for number in range(3)]),
            "months": gen.counts(70),
            "revenue": gen.amounts(50 * drift, 2),
            "mou": gen.amounts(500 / drift, 0),
            "recchrge": gen.amounts(40),
            "overage": pa.array(
                np.where(gen.generator.random(gen.size) < 0.25 * drift, 5.0, 0.0)
            ),
            "changem": gen.pick([2.5]),
            "eqpdays": gen.counts(900),
            "custcare": gen.counts(4),
            **{
                name: gen.amounts(9)
                for name in ("dropvce", "peakvce", "offpeakvce", "outcalls", "incalls")
            },
            "retcalls": gen.counts(1),
            "uniqsubs": gen.pick([1], pa.int32()),
            "income": gen.counts(9),
            "madecall": gen.pick([0, 1, None], pa.int32()),
            "raw_score": np.sqrt(score),
            "churn_score": score,
            "baseline_score": np.round(gen.generator.random(gen.size), 2),
            "churn_90d": pa.array(label.astype(np.int32), mask=null_label_mask),
        }
    )
    return table.take(gen.generator.permutation(gen.size))


def _make_boundary_timestamps(gen, step_days):
    """Generate timestamps within a microsecond of multiples of ``step_days`` from the first snapshot."""
    days = step_days * gen.generator.integers(
        -40 // step_days, 220 // step_days, gen.size
    )
    return (
        BASE_TIMESTAMP_MICROS + days * DAY_MICROS + gen.pick([0, 0, 1, -1]).to_numpy()
    )


def _make_score_feed():
    gen = _RandomDataGenerator(3, 500)
    scored_at = _make_boundary_timestamps(gen, 10)
    return gen.with_copies(
        pa.table(
            {
                "event_id": np.arange(gen.size),
                "deployment": gen.pick(["main", "main", "Main", ""]),
                "customerid": gen.customers(40, anonymous=True),
                "scored_at": pa.array(scored_at, TIMESTAMP_TYPE),
                "received_at": pa.array(
                    scored_at
                    + gen.pick(
                        [0, DAY_MICROS, DAY_MICROS + 1, 40 * DAY_MICROS]
                    ).to_numpy(),
                    TIMESTAMP_TYPE,
                ),
                "churn_score": gen.pick(
                    [None, 0.0, 0.2, 1.0, *gen.generator.beta(2, 7, 20)], pa.float64()
                ),
            }
        )
    )


def _make_churn_notices():
    gen = _RandomDataGenerator(4, 60)
    return gen.with_copies(
        pa.table(
            {
                "notice_id": np.arange(gen.size),
                "customerid": gen.customers(45),
                "churned_at": pa.array(
                    _make_boundary_timestamps(gen, 10),
                    TIMESTAMP_TYPE,
                    mask=gen.generator.random(gen.size) < 0.2,
                ),
                "reported_at": gen.pick(
                    [
                        BASE_TIMESTAMP_MICROS + days * DAY_MICROS
                        for days in (100, 200, 300)
                    ],
                    TIMESTAMP_TYPE,
                ),
                "remark": gen.pick(["made up\nfor a test", None]),
            }
        )
    )


def _make_usage_events():
    gen = _RandomDataGenerator(5, 900)
    started_at = (
        _make_boundary_timestamps(gen, 5)
        + gen.pick(
            [0, 30 * MINUTE_MICROS, 60 * MINUTE_MICROS, 45 * MINUTE_MICROS, DAY_MICROS]
        ).to_numpy()
    )
    return gen.with_copies(
        pa.table(
            {
                "event_id": np.arange(gen.size),
                "customerid": gen.customers(40, anonymous=True),
                "started_at": pa.array(started_at, TIMESTAMP_TYPE),
                "received_at": pa.array(
                    started_at + gen.pick([0, 40 * DAY_MICROS]).to_numpy(),
                    TIMESTAMP_TYPE,
                ),
                "kind": gen.pick(
                    [
                        "outbound",
                        " Inbound ",
                        "sms",
                        "CARE",
                        "retention",
                        "care\t",
                        None,
                    ]
                ),
                "outcome": gen.pick(
                    ["completed", "Dropped", "blocked ", "unanswered", None]
                ),
                "duration_s": gen.pick([None, 0, 61, 2**31 - 1], pa.int32()),
                "charge_cents": gen.pick([None, -250, 0, 99], pa.int32()),
                "agent_note": gen.pick(["made up\nfor a test", None]),
            }
        )
    )


def _make_classifier_models():
    nodes = [
        (0, 1, "custcare", 2.0, None, 100),
        (0, 2, "mou", 0.0, None, 70),
        (0, 3, None, None, 0.9, 30),
        (0, 4, None, None, 0.4, 10),
        (0, 5, "custcare", 1.0, None, 60),
        (0, 10, None, None, -0.5, 45),
        (0, 11, "eqpdays", 400.0, None, 15),
        (0, 22, None, None, -0.2, 5),
        (0, 23, None, None, 0.35, 10),
        (3, 1, None, None, 0.07, 100),
        (7, 1, "revenue", 30.0, None, 90),
        (7, 2, None, None, -0.3, 50),
        (7, 3, "mou", 300.0, None, 40),
        (7, 6, "revenue", 10.0, None, 25),
        (7, 7, None, None, 0.11, 15),
        (7, 12, None, None, 2.0, 1),
        (7, 13, None, None, 0.6, 24),
    ]
    return pa.table(
        {
            "model_version": [9, 2],
            "base_margin": [-0.1, 0.0],
            "nodes": pa.array([nodes[::-1], [(0, 1, None, None, 1.0, 1)]], NODES_TYPE),
            "platt_a": [5.0, 1.0],
            "platt_b": [-4.0, 0.0],
            "intercept": [-0.5, 0.0],
            "terms": pa.array(
                [
                    [
                        ("mou", -0.001),
                        ("uniqsubs", 0.3),
                        ("income", 0.0),
                        ("custcare", 0.2),
                    ],
                    [],
                ],
                TERMS_TYPE,
            ),
        }
    )


def _make_survival_models():
    terms = [
        [("months", 0.02), ("mou", 0.0004), ("lor", 0.1), ("custcare", -0.3)],
        [],
        [("custcare", -0.25)],
    ]
    return pa.table(
        {
            "model_version": [5, 1, 2],
            "intercept": [5.5, 6.0, 6.5],
            "shape": [1.4, 0.8, 1.0],
            "terms": pa.array(terms, TERMS_TYPE),
        }
    )


def _make_export_lines():
    # Synthetic CSV exports with intentionally malformed lines.
    files = {
        "long.csv": [
            'CustomerID, CHURN ,"MonthlyRevenue",MonthlyMinutes,revenue,"Odd, ""name""",ServiceArea',
            '1,Yes, 12.5 ,1e2,999,x,"A, ""B"""',
            '1,Yes, 12.5 ,1e2,999,x,"A, ""B"""',
            ',No,"1,024.50",inf,,,',
            "  ",
            "3,No,4",
            '4,No,1,2,3,4,"open',
            "5,No,1,2,3,4,5,6",
        ],
        "short.csv": ["months,custcare,customerid,", "NA,2,6,"],
        "blank_header.csv": [" ", "1,2"],
        "open_header.csv": ['changer,"mou', "1,2"],
    }
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    lines.append(("no_header.csv", 2, "1,2"))
    return pa.table(
        dict(
            zip(
                ("file_name", "line_no", "line_text"),
                zip(*lines, strict=True),
                strict=True,
            )
        )
    )


def make_edge_case_tables() -> dict[str, pa.Table]:
    """Build all input tables, keyed by table name."""
    return {
        "subscribers": _make_subscribers(),
        "export_lines": _make_export_lines(),
        "scored_cohorts": _make_scored_cohorts(),
        "score_feed": _make_score_feed(),
        "churn_notices": _make_churn_notices(),
        "usage_events": _make_usage_events(),
        "classifier_models": _make_classifier_models(),
        "survival_models": _make_survival_models(),
    }
