"""A small test corpus covering edge cases. All data, including the PII, is synthetic."""

import random
import re

import pyarrow as pa

SYLLABLES = ["an", "the", "or", "ing", "ü", "ción", "Ra", "es", "ti", "ß", "ea", "on"]
FOOTER = "All rights reserved {year}"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "size",
    "number",
    "place",
    "shard",
    "fingerprint",
    "host",
    "spans",
    "ids",
    "a.b",
]
SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        *((name, pa.string()) for name in ("text", "lang", "source")),
        ("n_chars", pa.int64()),
        *((name, pa.string()) for name in CONFLICTING_COLUMNS),
        ("tags", pa.map_(pa.string(), pa.string())),
    ]
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [30, 3, 1])[0] for word in words
    ).strip()


def documents() -> list[dict]:
    """Build the corpus rows. IDs: 0+ regular, 100+ exact duplicates, 200+ near-duplicates, 300+ other edge cases."""
    sources = ["hot", "b", "hot", "é", "hot", "Z", None]
    rows = [(n, generate_text(60 + 7 * n, n), sources[n % 7]) for n in range(40)]
    rows += [
        (40 + n, f"{generate_text(80, 40 + n)}\n{FOOTER.format(year=2000 + n)}", "hot")
        for n in range(8)
    ]
    rows += [(100 + n, generate_text(90, 100), sources[n % 7]) for n in range(40)]
    rows += [
        (200 + n, f"{generate_text(1500, 200)} ending{n}", sources[n % 7])
        for n in range(4)
    ]
    edge_case_texts = [
        None,
        "",
        " \t\n\r\v\f",
        "One",
        "Two WORDS",
        "a b　c\x1cd\x85e İ ΟΔΟΣ é 😀😀 <|endoftext|> it's  we'll\n\n    indented\r\n",
        "buy now #*$%&|<> " * 40,
        "same line\n\nsame line\n \nsame line \nsame line\r\n" + generate_text(60, 301),
        f"😀 write to ann.lee@mail.example.com or +1 (555) 555-0100 {generate_text(70, 302)} 10.0.0.1",
        f"{generate_text(70, 303)} 4111 1111 1111 1111",
        generate_text(30_000, 304),
        "x" * 20_000,
    ]
    rows += [(300 + n, text, "b") for n, text in enumerate(edge_case_texts)]
    rows += [
        (320, generate_text(55, 320), ""),
        (321, None, "mute"),
        (-5, generate_text(70, 321), "b"),
    ]
    rows += [(None, generate_text(65, 322), "b"), (None, generate_text(66, 323), "b")]
    rows += [(3, generate_text(67, 324), "b"), rows[7], rows[7]]
    random.Random(0).shuffle(rows)
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "mine") | {
        "tags": [("kind", "test")],
        "lang": None,
    }
    return [
        dict(
            extra_columns,
            doc_id=doc_id,
            text=text,
            source=source,
            n_chars=None if text is None else len(text),
        )
        for doc_id, text, source in rows
    ]


def make_documents_table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, SCHEMA)
