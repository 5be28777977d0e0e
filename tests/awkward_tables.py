"""Small test tables that cover edge cases. All patients, drugs and texts are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from stepflow.domain import CODE_LISTS
from stepflow.sources.schemas import SCHEMAS

VOCAB_SIZES = {"Diag": 9, "Proc": 5, "Med": 8, "Mole": 6}
SKEWED_PATIENT_ID = 5_000_000_000
NAN, INF = float("nan"), float("inf")
FIRST_ID = 10_000_000_000

_DRUGS = [
    "A",
    "a",
    "B b",
    "B  b",
    "Zé",
    "Zé",
    "ﾒ",
    "𠮷",
    "x.y`z",
    'q"u,o\\te',
    "p|q",
    "NA",
    "${env:HOME}",
]
_TEXTS = [
    None,
    "",
    "NA",
    " NA",
    "na",
    "Unknown",
    "𠮷区",
    "ﾒ",
    "a,b",
    'say "x"',
    "two\nlines",
    "007",
    "cr\r\nlf",
    "lone\rcr",
    "back\\slash\\",
    " padded ",
    "#tag",
    '"',
    '\\"',
    "L" * 9000,
]
_EDGE_CASE_HISTORIES = [
    ("A*B b- -a--ﾒ", "1+2+3"),
    ("A*A*a", "5"),
    ("*-A", "0+-1"),
    ("\tA *　a -𠮷", " 3.9　+\t-2.7"),
    ("A-a-A-a-A", "3.9+-2.7+.5+7.+1E1"),
    ("A-OnlyRejected", "1e+3"),
    ("A", "7d"),
    ("A-a", "nan+1"),
    ("A", "1000000000"),
    ("A", "٣"),
    ("A", "1e400"),
    ("A", "0x10"),
    ("A-a", "1"),
    (None, None),
    ("NA", "3"),
    ("A", "None"),
    ("-", "+"),
    (None, "x"),
    ("-".join(["A", "a*Zé"] * 65), "+".join(map(str, range(130)))),
    ("-".join(["A"] * 64), "+".join(["2"] * 64)),
]


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all twelve tables. Where keys can repeat, one hot key has a third of the rows."""
    rng = random.Random(seed)
    records = _make_records(rng)
    visits = _make_visits(rng)
    return {
        **make_reference_tables(seed),
        "treatment_records": records,
        "step_scores": _shuffle_with_duplicates(rng, _make_step_scores(rng, records)),
        "patient_visits": visits,
        "record_deliveries": _shuffle_with_duplicates(rng, _make_deliveries(rng)),
        "visit_scores": _shuffle_with_duplicates(rng, _make_visit_scores(rng)),
        "visit_edges": _shuffle_with_duplicates(rng, _edges(rng, visits)),
        "decoder_scores": _shuffle_with_duplicates(rng, _make_decoder_scores(rng)),
        "training_log": _shuffle_with_duplicates(rng, _make_training_log(rng)),
    }


def make_reference_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the reference tables for codes, drugs and molecules."""
    rng = random.Random(seed)
    weights = [0.0, 0.1, 1 / 6, 2 / 6, 0.34, 3 / 6, 4 / 6, 5 / 6, 0.9, 1.0]
    drugs = range(-1, VOCAB_SIZES["Med"] + 1)
    return {
        "code_vocab": [
            dict(
                kind=kind,
                code=code,
                word=f"{kind} {code}",
                embedding=[rng.gauss() for _ in range(16)],
            )
            for kind, size in VOCAB_SIZES.items()
            for code in range(size)
        ],
        "drug_interactions": [
            dict(med_a=a, med_b=b) for a in drugs for b in drugs if rng.random() < 0.15
        ],
        "drug_molecules": [
            dict(
                med_code=drug,
                list_no=list_no,
                smiles=rng.choice([None, "", "CC"]),
                is_valid=rng.choice([True, True, False, None]),
            )
            for drug in reversed(range(VOCAB_SIZES["Med"]))
            for list_no in rng.sample(range(9), rng.randrange(4))
        ],
        "molecule_relevance": [
            dict(kind=kind, code=code, mole_code=mole_code, weight=rng.choice(weights))
            for kind in CODE_LISTS
            for code in range(VOCAB_SIZES[kind] + 1)
            for mole_code in rng.sample(
                range(VOCAB_SIZES["Mole"] + 1), rng.choice([0, 1, 1, 3, 4])
            )
        ],
    }


def _shuffle_with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = (
        rows
        + rng.choices(rows, k=len(rows) // 10)
        + [rng.choice(rows)] * (len(rows) // 2)
    )
    return rng.sample(rows, len(rows))


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2023, 1, 1) + timedelta(
        days=45 * rng.randrange(12), microseconds=rng.randrange(2)
    )


def _maybe_null_or_nonfinite(rng: random.Random, value: float) -> float | None:
    return value if rng.random() < 0.85 else rng.choice([None, NAN, INF, -INF])


def _logit(rng: random.Random) -> float | None:
    return _maybe_null_or_nonfinite(
        rng,
        rng.choice([0.0, -0.0, 1.0, -1.0, 999.0, -999.0, *[rng.gauss(-0.5, 2)] * 6]),
    )


def _make_records(rng: random.Random) -> list[dict]:
    histories = list(_EDGE_CASE_HISTORIES)
    for _ in range(90):
        combos = [
            "*".join(rng.choices(_DRUGS, k=rng.randint(1, 3)))
            for _ in range(rng.randint(1, 4))
        ]
        histories.append(
            ("-".join(combos), "+".join(str(rng.randrange(40)) for _ in combos))
        )
    schema = StructType.fromDDL(SCHEMAS["treatment_records"])
    numeric_columns = [
        column.name for column in schema if column.dataType == DoubleType()
    ]
    records = [
        {
            name: _maybe_null_or_nonfinite(rng, float(rng.randint(-1, 3)))
            for name in numeric_columns
        }
        | {
            name: rng.choice(_TEXTS)
            for name in ("drug_path", "out_diagnosis_code", "sex", "home_district")
        }
        | dict(
            padmno=rng.choice(
                ["000000000", f"{rng.randrange(60):09}", rng.choice(_TEXTS)]
            ),
            drug_sequence=sequence,
            drug_time=times,
            respiratory_comorbidity=_maybe_null_or_nonfinite(rng, 0.1),
            cancer_comorbidity=0.0,
            stay_cost=_maybe_null_or_nonfinite(rng, rng.lognormvariate(8, 1)),
            gene_score=rng.choice([None, NAN]),
            discharged_at=rng.choice([None, *[_random_timestamp(rng)] * 5]),
        )
        for sequence, times in histories
    ]
    records += records[:5]
    ids = rng.sample(range(FIRST_ID, FIRST_ID + 500), len(records))
    return [
        record | {"record_id": record_id} for record, record_id in zip(records, ids)
    ]


def _make_step_scores(rng: random.Random, records: list[dict]) -> list[dict]:
    def make_logits() -> list | None:
        drugs = rng.sample(
            [*_DRUGS, "Elsewhere", "OnlyRejected", None], rng.randrange(12)
        )
        return rng.choice(
            [
                None,
                *[[dict(drug=drug, logit=_logit(rng)) for drug in drugs] + [None]] * 9,
            ]
        )

    return [
        dict(
            record_id=record["record_id"],
            step=step,
            time_pred=_logit(rng),
            drug_logits=make_logits(),
        )
        for record in records
        for step in rng.sample(range(-1, 4), 3)
    ]


def _make_code_lists(rng: random.Random, stray_share: float) -> dict[str, list | None]:
    def make_code(kind: str) -> int | None:
        if rng.random() < stray_share:
            return rng.choice([None, None, -1, VOCAB_SIZES[kind], 2**31 - 1, -(2**31)])
        return rng.randrange(VOCAB_SIZES[kind] - 1)

    return {
        column: (
            None
            if rng.random() < 0.1
            else [make_code(kind) for _ in range(rng.randrange(6))]
        )
        for kind, column in CODE_LISTS.items()
    }


def _make_visits(rng: random.Random) -> list[dict]:
    return [
        dict(
            visit_id=visit_id,
            patient_id=rng.choice(
                [
                    SKEWED_PATIENT_ID,
                    FIRST_ID + rng.randrange(30),
                    FIRST_ID + rng.randrange(24, 30),
                ]
            ),
            admitted_at=_random_timestamp(rng),
            **_make_code_lists(rng, stray_share=0.15),
        )
        for visit_id in rng.sample(range(FIRST_ID, FIRST_ID + 130), 120)
    ]


def _make_deliveries(rng: random.Random) -> list[dict]:
    def make_visit_version() -> dict | None:
        visit = dict(
            visit_id=FIRST_ID + rng.randrange(115, 145),
            admitted_at=_random_timestamp(rng),
        )
        visit |= _make_code_lists(rng, stray_share=0.04)
        return rng.choice(
            [
                None,
                visit | {"visit_id": None},
                visit | {"admitted_at": None},
                *[visit] * 12,
            ]
        )

    return [
        dict(
            delivery_id=FIRST_ID + i,
            patient_id=FIRST_ID + rng.randrange(40),
            sent_at=datetime(2024, rng.randint(1, 3), 1),
            visits=rng.choice(
                [None, *[[make_visit_version() for _ in range(rng.randrange(7))]] * 9]
            ),
        )
        for i in range(45)
    ]


def _make_visit_scores(rng: random.Random) -> list[dict]:
    return [
        dict(visit_id=visit_id, patient_id=visit_id, med_code=drug, logit=_logit(rng))
        for visit_id in range(FIRST_ID + 10, FIRST_ID + 135)
        for drug in rng.sample(
            range(-1, VOCAB_SIZES["Med"] + 1), rng.choice([1, 2, 6, 10, 10])
        )
    ]


def _edges(rng: random.Random, visits: list[dict]) -> list[dict]:
    edges = []
    for visit in [*visits[5:], visits[0] | {"visit_id": 1}]:
        visit_codes = [
            (kind, code)
            for kind, column in CODE_LISTS.items()
            for code in visit[column] or []
            if code is not None
        ]
        for _ in range(rng.choice([0, 3, 12, 40])):
            (src_kind, src_code), (dst_kind, dst_code) = rng.choices(
                [*visit_codes, ("Med", 7), ("diag", 1)], k=2
            )
            edges.append(
                dict(
                    visit_id=visit["visit_id"],
                    src_kind=src_kind,
                    src_code=src_code,
                    dst_kind=dst_kind,
                    dst_code=dst_code,
                )
            )
    return edges


def _make_decoder_scores(rng: random.Random) -> list[dict]:
    return [
        dict(visit_id=visit_id, slot=slot, token_code=token, score=_logit(rng))
        for visit_id in range(FIRST_ID + 60, FIRST_ID + 135)
        for slot in rng.sample(range(12), rng.randint(1, 9))
        for token in rng.sample([0, 1, 2, 3, 4, 5, 131, 132], rng.randint(1, 4))
    ]


def _make_training_log(rng: random.Random) -> list[dict]:
    metrics = (
        "ja",
        "ddi_rate",
        "avg_p",
        "avg_r",
        "avg_f1",
        "prauc",
        "avg_med",
        "train_ja",
    )

    def make_batches() -> list | None:
        entries = [
            dict(
                n_rows=rng.choice([None, 0, 16, 2**31 - 1]),
                loss=_maybe_null_or_nonfinite(rng, rng.random()),
                ddi_loss=_maybe_null_or_nonfinite(rng, 0.5),
            )
            for _ in range(rng.randrange(5))
        ]
        return rng.choice([None, entries, entries * 2, [*entries, None]])

    return [
        {
            name: _maybe_null_or_nonfinite(
                rng, rng.choice([0.0, 0.25, 0.5]) * (run > 1)
            )
            for name in metrics
        }
        | dict(run_id=FIRST_ID + run, epoch_no=epoch, batches=make_batches())
        for run in range(20)
        for epoch in rng.sample(range(16), rng.choice([1, 1, 5, 13]))
    ]
