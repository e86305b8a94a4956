"""Small test datasets. All posts, names, URLs and malformed records are synthetic."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from labelloop.schemas import TABLES

HEADER = "target,id,date,flag,user,text"

# "=)" shadows "o=)", and replacing "=)" with its name after an "=" creates a match for "=E".
EMOTICONS = [
    ("=)", "grin"),
    ("$.$", "rich"),
    ("\\o/", "cheer"),
    ("=E", "fangs"),
    ("o=)", "halo"),
]
EMOTICONS += [("^^", "beam"), ("\N{SLIGHTLY SMILING FACE}", "grin"), ("<(oo)>", "pig")]
SLANG = [("GM", "Great Morning"), ("ZZ", "so\ttired, GM"), ("quiet", "never matches")]
SLANG += [("C$", "costs $1 \\ each"), ("OLÉ", "Well Played!"), ("GM", "Good Morning")]
STOP_WORDS = ["the", "the", "A", "not", "can't"]

EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    "!!!",
    "! !",
    "null",
    "1<2 and 3>2 <<i>> <a\nb> <c\rd> <(oo)> <",
    "awww.so cute HTTP://X.EXAMPLE http:// https://x.example/a\xa0b www.x.example\u200by",
    "o=) ==) ^^^ $.$ \\o/\N{SLIGHTLY SMILING FACE}",
    "gm gm! zz quiet c$ olé",
    "@ann - well #done !",
    " lead\x1fing\x85and\u3000trailing\u2028",
    'she said "hi, there" \\ \r\nnext\rline\n',
    "Don’t CAFÉ утро 今日 ５",
    "coffee " * 700 + "x" * 3000,
]

MALFORMED_CSV_LINES = [
    "",
    HEADER,
    '"target","id","date","flag","user","text"',
    "4,701,d,f,u",
    "4,702,d,f,u,t,extra",
    '4,703,d,f,u,stray " quote',
    '4,704,d,f,u,"unclosed',
    '4,705,d,f,u,"closed" early',
    '4,706,d,f,u, "space first"',
    '"4",000707,"","",u,"a ""b"", c\\"',
    ",708,,,,",
    '"","709",d,f, padded ,""""',
    "4,999999999999999999,d,f,u,eighteen digits",
    "4,9999999999999999999,d,f,u,nineteen digits",
    "4, 710,d,f,u,padded id",
    "4,-711,d,f,u,negative id",
    "4,n/a,d,f,u,no id",
    "4,７１２,d,f,u,wide digits",
    "4.,713,d,f,u,bad target",
    "1e1,714,d,f,u,bad target",
    "12345678901.5,715,d,f,u,large target",
    "4,716\u2028,d,f,u,separator after the id",
    '2,717,d,f,u,"nul \x00 mark \ufeff end \uffff"',
    "4,718,d,f,u,one id",
    "0,718,d,f,u,two targets",
    '4,719,d,f,u,"' + 'long "" ' * 5000 + '"',
]

MALFORMED_PAYLOADS = [
    None,
    "",
    "plain words",
    "null",
    '[{"id": 1}]',
    '{"id": 1, "text": "cut',
    '{"id": 1, "target": NaN}',
    '{"id": 1} trailing',
    '{"id": 1}{"id": 2}',
    '{"id": 1}, {"id": 2}',
    '{"id": 1}]',
    '{"id": 1,}',
    "{'id': 1}",
    '{"id": 012}',
    '{"id": 1, "text": "raw\ttab"}',
    "{}",
    '{"ID": 1, "TEXT": "upper"}',
    '{"id": null}',
    '{"id": 12.5}',
    '{"id": 12.0}',
    '{"id": -3}',
    '{"id": true}',
    '{"id": " 12"}',
    '{"id": "12\\n"}',
    '{"id": 9999999999999999999}',
    '{"via": {"id": 5}}',
    ' {"id": "00801", "target": "4", "date": 5, "flag": true, "user": ["x"], "text": {"a": 1}}\n',
    '{"text": "caf\\u00e9 \\"q\\" \\ud83d\\ude42", "target": 4, "id": 999999999999999999}',
    '{"id": 0, "target": 4e0, "text": "", "TEXT": "ignored", "date": "-0"}',
]

_SENTIMENT_WORDS = {
    4.0: "good great happy love sunny =) gm \\o/".split(),
    0.0: "bad sad tired late rain zz ugh not".split(),
}
_NEUTRAL_WORDS = "the a day morning coffee bus tea work home week".split()
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def tables(n_pool=300, n_corpus=400):
    """Generate each test table as a list of dicts. The pool and corpus sizes are approximate."""
    rng = random.Random(11)
    split_specs = ((1, 90), (201, 80), (1001, n_pool))
    init_posts, test_posts, pool_posts = (
        _posts(rng, first_id, n) for first_id, n in split_specs
    )
    labels = _labels(rng, pool_posts)
    init_posts += [
        init_posts[20],
        init_posts[20],
        init_posts[21] | {"target": 4 - init_posts[21]["target"]},
        pool_posts[30],
    ]
    pool_posts += [pool_posts[40]] * 150 + [test_posts[25]]
    rows_by_table = {
        "init_posts": init_posts,
        "test_posts": test_posts,
        "pool_posts": pool_posts,
        "post_labels": labels,
        "corpus_lines": _generate_csv_lines(_posts(rng, 2001, n_corpus)),
        "topic_messages": _generate_messages(rng, test_posts),
        "metric_writes": _generate_metric_writes(rng),
        "saved_models": [_generate_model(rng, model_id) for model_id in (7, 8, 11)],
        "search_requests": _add_sequence_numbers(
            [["Good, GOOD morning"], [None], ["?!"], ["утро"], ["qqq"]]
        ),
        "emoticons": _add_sequence_numbers(EMOTICONS),
        "slang_terms": _add_sequence_numbers(SLANG),
        "stop_words": [(word,) for word in STOP_WORDS],
        "pages": _add_sequence_numbers(
            [("https://page.example", text) for text in EDGE_CASE_TEXTS]
        ),
        "pool_arrivals": _add_arrival_times(
            pool_posts[5:] + [{"id": 99_999}], hours=31
        ),
        "label_arrivals": _add_arrival_times(labels, hours=47),
    }
    for table_name, rows in rows_by_table.items():
        columns = get_arrow_schema(table_name).names
        records = [
            row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
        ]
        rows_by_table[table_name] = [
            {column: row[column] for column in columns} for row in records
        ]
        rng.shuffle(rows_by_table[table_name])
    return rows_by_table


def get_arrow_schema(table_name):
    """Convert a table's DDL schema to a PyArrow schema."""
    fields = (field.split() for field in TABLES[table_name].split(", "))
    return pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )


def write(rows_by_table, output_dir):
    """Write tables as Parquet and return the output directory path."""
    for table_name, rows in rows_by_table.items():
        pq.write_table(
            pa.Table.from_pylist(rows, get_arrow_schema(table_name)),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def payload(post):
    """Serialise a post as a JSON message payload."""
    column_mapping = {"post_date": "date", "user_name": "user"}
    return json.dumps(
        {column_mapping.get(column, column): value for column, value in post.items()}
    )


def _add_sequence_numbers(rows):
    return [(sequence_number, *row) for sequence_number, row in enumerate(rows, 5001)]


def _add_arrival_times(rows, hours):
    """Add out-of-order arrival timestamps within a one-week window."""
    return [
        row
        | {"arrived_at": datetime(2022, 3, 10) + timedelta(hours=index * hours % 168)}
        for index, row in enumerate(rows)
    ]


def _posts(rng, first_id, count):
    posts = []
    for index in range(count):
        target = rng.choice(list(_SENTIMENT_WORDS))
        words = rng.choices(
            _SENTIMENT_WORDS[target] * 3
            + _SENTIMENT_WORDS[4 - target]
            + _NEUTRAL_WORDS,
            k=9,
        )
        posts.append(
            {
                "id": first_id + index,
                "target": {3: None, 17: 2.0}.get(index, target),
                "post_date": rng.choice(["Mon Apr 04 01:15:20 PDT 2022", "", None]),
                "flag": "NO_TOPIC",
                "user_name": rng.choice(
                    ["feed"] * 5 + ["ann", "Ann", "ann ", "bo", "", None]
                ),
                "text": (
                    EDGE_CASE_TEXTS[index]
                    if index < len(EDGE_CASE_TEXTS)
                    else " ".join(words)
                ),
            }
        )
    for post in posts[-8:]:
        post["text"] = "the same stock text"
    return posts


def _labels(rng, pool_posts):
    labels = [post for post in pool_posts if rng.random() < 0.9]
    labels += [post | {"target": 4 - post["target"]} for post in pool_posts[50:60]]
    labels += [post | {"user_name": "renamed"} for post in pool_posts[60:65]]
    return (
        labels
        + [pool_posts[40]] * 100
        + [pool_posts[3], pool_posts[70] | {"id": 99_999}]
    )


def _generate_csv_lines(posts):
    lines = [("odd 100%+ü=1.csv", line) for line in MALFORMED_CSV_LINES]
    lines += [("empty.csv", HEADER), ("marked.csv", "\ufeff" + HEADER), ("007", HEADER)]
    lines += [("", "4,no id,d,f,u,in a file without a name")]
    for post in posts[len(EDGE_CASE_TEXTS) :] + [posts[45]] * 60:
        values = [
            post[column]
            for column in ("target", "id", "post_date", "flag", "user_name")
        ]
        line = ",".join("" if value is None else str(value) for value in values)
        lines.append(("007", f'{line},"{post["text"]}"'))
    return _add_sequence_numbers(lines)


def _generate_messages(rng, test_posts):
    post_versions = (
        test_posts[:10]
        + [post | {"flag": None} for post in test_posts[10:20]]
        + _posts(rng, 260, 40)
    )
    post_versions += [post | {"id": 230} for post in _posts(rng, 0, 45)]
    payloads = [payload(post) for post in post_versions] + MALFORMED_PAYLOADS
    rng.shuffle(payloads)
    messages = []
    for index, raw_payload in enumerate(payloads):
        arrived_at = datetime(2022, 3, 13) + timedelta(minutes=20 * index)
        delay_seconds = rng.choice([None, -2, 0, 0.25, 600, 600.000001, 200_000])
        sent_at = (
            None
            if delay_seconds is None
            else arrived_at - timedelta(seconds=delay_seconds)
        )
        messages.append((1_000_000 + 3 * index, sent_at, arrived_at, raw_payload))
    return messages + rng.sample(messages, 40)


def _generate_metric_writes(rng):
    def sample_metric():
        return rng.choice([None, 0.6, 0.75, 0.8])

    sizes = [None, *range(10, 24)]
    writes = [
        (rng.choice(sizes), 9000 + n, 900 + n % 4, *[sample_metric()] * 4)
        for n in range(70)
    ]
    return writes + [(None, 9100, 950, *[0.9] * 4), (5, 9101, 951, *[None] * 4)]


def _generate_model(rng, model_id):
    return model_id, rng.gauss(0, 0.1), [rng.gauss(0, 0.2) for _ in range(1000)]
