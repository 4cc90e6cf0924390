"""Build a small dataset of edge-case rows. All emails, keys and corrupt bytes are synthetic test data."""

import csv
import io
import random
from datetime import datetime, timedelta

from mailsieve.sources.tables import table_path
from tests.support import write_rows

HAM_WORDS = ["meeting", "report", "lunch", "budget", "café", "minutes", "don't", "план"]
SPAM_WORDS = ["WINNER", "prize", "pills", "cheap", "offer", "casino", "e-card", "𝐚𝐛𝐜"]
COMMON_WORDS = ["the", "The", "and", "you", "today", "please", "42", "a_b", "x", "ｚｚ"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12345",
    "Subject:",
    "Subject: The subject is NEW NEW 4 you!",
    'say "hi", C:\\new\\"folder"\\',
    "  outer space and a lone\rreturn\r\nand more\n",
    "x² ½ ① ٢٤ ７ cafe\u0301s",
    "no\u00a0break\u2003em\u2028line\x1cfile\x85next\u200bzero\u3000wide\x0bvertical",
    "🎉 prize🎉prize 中文字 \uffee",
    "#comment\x00with a null",
    "nan",
    '""',
    "(intercept) (prior)",
    "prize the " * 400 + "meeting",
]
EDGE_CASE_LABELS = [None, "", "SPAM", "ham ", "Ham", "unsure"]
STOP_LISTS = {"cleaning": ("the", "is", "you", "don't"), "counting": ("the", "and")}
# Widely spaced IDs that cover negative, positive and beyond-32-bit values.
ID_STARTS = [-(2**62), -40, 7, 2**31, 2**62]
LARGE_CLIENT_ID = 2**40
# Mersenne primes give short, insecure keys that are only suitable for tests.
PRIMES = {11: (2**127 - 1, 2**107 - 1), 12: (2**89 - 1, 2**61 - 1)}
BASE_TIMESTAMP = datetime(2024, 2, 26, 23, 30)


def build(data_dir: str) -> None:
    """Write all test tables to the data directory."""
    rng = random.Random(5)
    mails = [
        (_id(i), _make_client_id(i), *_make_labelled_text(rng, i)) for i in range(120)
    ]
    tables = {
        "mails": mails,
        "mail_files": _make_mail_files(rng),
        "mail_exports": _make_exports(rng),
        "inbox_mails": _make_inbox(rng),
        "mail_sequences": _make_sequences(rng),
        "score_log": _make_score_log(rng),
        "sealed_values": _make_encrypted_values(rng),
        "stop_words": [
            (word, list_name)
            for list_name, words in STOP_LISTS.items()
            for word in words
        ],
        "key_pairs": [
            (key_id, _int_to_bytes(p * q), _int_to_bytes(p), _int_to_bytes(q))
            for key_id, (p, q) in PRIMES.items()
        ],
        "linear_weights": list(_make_linear_weights().items()),
        "sealed_weights": [
            (term, 11, _encrypt(rng, 11, int(value * 2**32)))
            for term, value in _make_linear_weights().items()
        ],
        "net_weights": _make_network_weights(rng),
        "documents": [(1, "a"), (2, None), (3, "a"), (2**40, "")],
        "labels": [(1, 1), (2, None), (2**40, 0), (9, 1)],
    }
    for table_name, rows in tables.items():
        write_rows(
            table_path(data_dir, table_name), table_name, rng.sample(rows, len(rows))
        )


def make_csv_with_header(n_records: int) -> str:
    """Return CSV content with a header and labelled emails, starting with the edge-case texts."""
    rng, buffer = random.Random(6), io.StringIO()
    records = [_make_labelled_text(rng, i) for i in range(n_records)]
    csv.writer(buffer).writerows([("label", "email"), *records])
    return buffer.getvalue()


def _id(index):
    return ID_STARTS[index % len(ID_STARTS)] + 3 * index


def _make_client_id(index):
    return LARGE_CLIENT_ID if index % 3 == 0 else index % 7 - 2


def _make_labelled_text(rng, index):
    label = "spam" if rng.random() < 0.4 else "ham"
    if index < len(EDGE_CASE_TEXTS):
        return label, EDGE_CASE_TEXTS[index]
    if index % 4 == 0:
        return (
            rng.choice(["spam"] * 9 + ["ham"]),
            "Subject: cheap pills, the same for everyone",
        )
    vocabulary = (SPAM_WORDS if label == "spam" else HAM_WORDS) + COMMON_WORDS
    rare_word = "only" + "abcdefg"[index % 7] * (index // 7)
    text = " ".join(
        ["Subject:", *rng.choices(vocabulary, k=rng.randint(1, 25)), rare_word]
    )
    return (rng.choice(EDGE_CASE_LABELS) if index % 13 == 0 else label), text


def _make_mail_files(rng):
    files = {}
    for i in range(60):
        label, text = _make_labelled_text(rng, i)
        folder = "spam" if label == "spam" else "ham"
        content = (text or "").encode(
            "latin-1" if folder == "spam" else "utf-8", errors="ignore"
        )
        files[f"box{i % 3}/{folder}/{i:03d}.ham.txt"] = content
    files |= {
        "box0/ham/latin.txt": b"caf\xe9",
        "box0/ham/surrogate.txt": b"a\xed\xa0\x80b\xf0\x9f\x98",
        "box0/ham/marked.txt": b"\xef\xbb\xbfmark\r\r\n\n",
        "box0/spam/every byte+%20.txt": bytes(range(256)),
        "box0/spam/_under.txt": b"prize",
        "box0/ham/.txt": b"meeting",
        "box1/ham/empty.txt": b"",
        "box1/ham/upper.TXT": b"report",
        "box1/spam/no_ending": b"offer",
        "box1/ham/old/deep.txt": b"lunch",
        "box1/Spam/case.txt": b"cheap",
        "box2/drafts/draft.txt": b"",
        "ham/shallow.txt": b"budget",
    }
    return [
        (path, BASE_TIMESTAMP - timedelta(days=30 * i), files[path])
        for i, path in enumerate(files)
    ]


def _make_exports(rng):
    files = []
    for layout, delimiter in (("csv_header", ","), ("csv_plain", ","), ("tsv", "\t")):
        header = [["label", "email"]] if layout == "csv_header" else []
        edge_case_rows = [
            [],
            ["ham"],
            ["", ""],
            [""],
            [" "],
            ["spam", "a", "b"],
            ["ham", "a", ""],
        ]
        edge_case_rows += [["label", "email"], ["ham", '"' * 9001]]
        for file_index, line_terminator in enumerate(("\n", "\r\n")):
            buffer = io.StringIO()
            rows = (
                header
                + edge_case_rows
                + [list(_make_labelled_text(rng, i)) for i in range(30)]
            )
            csv.writer(
                buffer, delimiter=delimiter, lineterminator=line_terminator
            ).writerows(rows)
            text = line_terminator + buffer.getvalue().removesuffix("\r\n")
            files.append((f"{layout}/{'é𝐚'[file_index]}.txt", layout, text))
        files += [
            (f"{layout}/empty.txt", layout, ""),
            (f"{layout}/ｚ.txt", layout, "label,email"),
        ]
    return files


def _make_inbox(rng):
    deliveries = []
    for i in range(30):
        arrived_at = BASE_TIMESTAMP + timedelta(hours=17 * i)
        sent_at = (
            None
            if i % 6 == 0
            else arrived_at - timedelta(hours=rng.choice([-3, 0, 1, 900]))
        )
        text = "prize" if i == 29 else _make_labelled_text(rng, i)[1]
        deliveries += [(_id(i), _make_client_id(i), sent_at, arrived_at, text)] * {
            0: 2,
            17: 15,
        }.get(i, 1)
    return deliveries


def _make_sequences(rng):
    rows = []
    for i in range(131):
        label = int(rng.random() < 0.4)
        token_ids = [
            rng.randint(1, 12) + 12 * label
            for _ in range(rng.choice([0, 0, 3, 17, 30]))
        ]
        rows.append(
            (_id(i), _make_client_id(i), [0] * (30 - len(token_ids)) + token_ids, label)
        )
    return rows


def _make_score_log(rng):
    rows = []
    for i in range(400):
        score = rng.choice(
            [
                0.0,
                -0.0,
                0.5,
                1.0,
                1e-60,
                1 - 1e-12,
                -1.0,
                float("nan"),
                None,
                *[rng.random()] * 6,
            ]
        )
        model = ("small", 1, "test")
        if i % 4:
            model = ("big", 1 + i % 3, rng.choice(["train", "test", "test"]))
        label = rng.choice([0, 0, 0, 1, 1, -1, None])
        rows.append((_id(i), *model, _make_client_id(i // 3), i % 2, label, score))
    rows += [
        (1001, "only_ham", 1, "test", 1, 0, 0, 0.2),
        (1002, "only_spam", 1, "test", 1, 0, 1, 0.2),
    ]
    rows += [
        (1003, "untested", 1, "train", 1, 0, 1, 0.0),
        (1004, "big", 9, "test", 1, 0, None, 0.3),
    ]
    log_ids = range(-5, 2**40, 2**31)
    return [
        (log_id, *row[1:])
        for log_id, row in zip(log_ids, rows)
        for _ in range(1 + (log_id % 9 == 0))
    ]


def _int_to_bytes(value):
    return value.to_bytes((value.bit_length() + 7) // 8)


def _encrypt(rng, key_id, plaintext):
    n = PRIMES[key_id][0] * PRIMES[key_id][1]
    return _int_to_bytes(
        pow(n + 1, plaintext % n, n * n) * pow(rng.randrange(2, n), n, n * n) % (n * n)
    )


def _make_encrypted_values(rng):
    p, q = PRIMES[11]
    plaintexts = [
        0,
        1,
        -1,
        2**63 - 1,
        2**63,
        -(2**63),
        p + 5,
        *(rng.randint(-(2**40), 2**40) for _ in range(25)),
    ]
    values = [(11, _encrypt(rng, 11, plaintext)) for plaintext in plaintexts]
    values += [(12, _encrypt(rng, 12, plaintext)) for plaintext in plaintexts[-6:]]
    values += [
        (11, corrupt)
        for corrupt in (
            None,
            b"",
            b"\0",
            _int_to_bytes(p),
            _int_to_bytes((p * q) ** 2 + 1),
            values[9][1][:20],
        )
    ]
    values += [(11, b"\0\0" + values[9][1]), (99, values[9][1]), (99, None)]
    factors = [1, 1, 2, -3, 0, None, 1500, 2**31 - 1]
    rows = [
        (_id(i), _make_client_id(i), key_id, factors[i % 8], ciphertext)
        for i, (key_id, ciphertext) in enumerate(values)
    ]
    return [*rows, *rows[:4], (5000, 77, 12, 0, values[33][1])]


def _make_linear_weights():
    spam_weights = dict.fromkeys(("winner", "pills", "cheap", "𝐚𝐛𝐜"), 1.25)
    ham_weights = dict.fromkeys(("meeting", "café", "план"), -0.75)
    return (
        spam_weights
        | ham_weights
        | {
            "(intercept)": -0.5,
            "prize": 0.5,
            "the": 0.0,
            "intercept": 0.125,
            "unseen": 3.0,
        }
    )


def _make_network_weights(rng):
    rows, embedding_dim, hidden_dim = [], 4, 3
    vocabulary = [
        None,
        *dict.fromkeys(
            word.lower() for word in HAM_WORDS + SPAM_WORDS + COMMON_WORDS[:3]
        ),
        None,
    ]
    for model_name, gates in {
        "fed_gru": "rzc",
        "gru": "rzc",
        "lstm": "ifoc",
        "simple_rnn": "c",
    }.items():
        shapes = {
            "embedding": (len(vocabulary), embedding_dim),
            "w_out": (1, hidden_dim),
            "b_out": (1, 1),
        }
        for gate in gates:
            shapes |= {
                f"wx_{gate}": (hidden_dim, embedding_dim),
                f"wh_{gate}": (hidden_dim, hidden_dim),
            }
            shapes |= {f"bx_{gate}": (1, hidden_dim), f"bh_{gate}": (1, hidden_dim)}
        for tensor, (n_rows, n_columns) in shapes.items():
            # Large output weights push some gradient norms above the clipping threshold.
            init_range = 12 if tensor == "w_out" else 0.7
            for row_no in range(n_rows):
                word = (
                    vocabulary[row_no]
                    if tensor == "embedding" and model_name != "fed_gru"
                    else None
                )
                weights = [
                    rng.uniform(-init_range, init_range) for _ in range(n_columns)
                ]
                rows.append((model_name, tensor, row_no, word, weights))
    return rows
