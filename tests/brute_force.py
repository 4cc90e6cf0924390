"""Naive row-by-row reference implementations of the library's logic, sharing none of its code."""

import csv
import hashlib
import io
import math
import re
import string
from collections import Counter, defaultdict

import numpy as np

csv.field_size_limit(2**30)


def terms(text):
    return re.findall(r"\w\w+", (text or "").lower())


def words(text):
    delimiters = "\t\n" + string.punctuation.replace("'", "")
    normalized = "".join(
        " " if character in delimiters else character
        for character in (text or "").lower()
    )
    return [word for word in normalized.split(" ") if word]


def normalized_words(text):
    lowered = "nan" if text is None else text.lower()
    return "".join(
        character
        for character in lowered
        if "a" <= character <= "z" or character.isspace()
    ).split()


def stripped(text):
    return "".join(
        char
        for char in text or ""
        if char not in string.punctuation and not char.isdigit()
    )


def cleaned(text, stop_words):
    return " ".join(
        token
        for token in stripped(text).split()
        if token != "Subject" and token.lower() not in stop_words
    )


def shuffle_rows(rows, key):
    return sorted(
        rows, key=lambda row: hashlib.md5(f"13:{row[key]}".encode()).hexdigest()
    )


def train_test_split(rows, key):
    n_test = -(-3 * len(rows) // 10)
    return shuffle_rows(rows, key)[n_test:], shuffle_rows(rows, key)[:n_test]


def deduplicate(rows, key):
    return list({row[key]: row for row in rows}.values())


def parse_mails_leniently(files):
    """Return the path, text and label (-1 or +1) of each file located directly in a class folder."""
    labels = {"ham": -1, "spam": 1}
    return [
        (
            file["file_path"],
            re.sub("\r\n?", "\n", file["file_bytes"].decode(errors="replace")),
            labels[parts[1]],
        )
        for file in files
        if len(parts := file["file_path"].split("/")) == 3 and parts[1] in labels
    ]


def parse_records(exports, layout):
    """Return the path, record number, label, email and target of each record with at most two fields."""
    records = []
    for file in (file for file in exports if file["layout"] == layout):
        lines = io.StringIO(file["file_text"], newline="")
        parsed = [
            fields
            for fields in csv.reader(lines, delimiter="\t" if layout == "tsv" else ",")
            if fields
        ]
        for record_no, fields in enumerate(parsed[layout == "csv_header" :], 1):
            label = fields[0] or None
            email = (fields[1:] or [""])[0] or None
            if len(fields) > 2:
                continue
            if layout == "csv_header":
                records.append(
                    (file["file_path"], record_no, label, email, int(label != "ham"))
                )
            else:
                records.append(
                    (
                        file["file_path"],
                        record_no,
                        label,
                        email or "nan",
                        int(label == "spam"),
                    )
                )
    return sorted(records, key=lambda record: record[:2])


def auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pairwise_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return (
        float((np.sign(pairwise_diffs).mean() + 1) / 2) if pairwise_diffs.size else None
    )


def accuracy(labels, predictions):
    return float(np.mean(np.asarray(labels) == np.asarray(predictions)))


def f1(labels, predictions):
    true_positives = sum(
        label == 1 and predicted == 1 for label, predicted in zip(labels, predictions)
    )
    return (
        float(2 * true_positives / (sum(labels) + sum(predictions)))
        if true_positives
        else 0.0
    )


def cross_entropy(label, score):
    return min(-math.log(max(score if label == 1 else 1 - score, 1e-300)), 100.0)


def load_tensors(net_weights, model_name):
    rows = defaultdict(list)
    for row in sorted(net_weights, key=lambda row: row["row_no"]):
        if row["model_name"] == model_name:
            rows[row["tensor"]].append(row["weights"])
    return {name: np.array(values) for name, values in rows.items()}


def _sigmoid(value):
    return 1 / (1 + np.exp(-value))


def _gate_inputs(net, x, h, gates):
    x_proj = {gate: net[f"wx_{gate}"] @ x + net[f"bx_{gate}"][0] for gate in gates}
    return x_proj, {
        gate: net[f"wh_{gate}"] @ h + net[f"bh_{gate}"][0] for gate in gates
    }


def run_network(net, token_ids, steps=None):
    """Return the final hidden state and the score. For a GRU, append intermediate activations to ``steps``."""
    gates = [name[3:] for name in net if name.startswith("wx_")]
    h = cell = np.zeros(net["w_out"].shape[1])
    for token_id in token_ids:
        row_no = token_id if 0 <= token_id < len(net["embedding"]) else 0
        x_proj, h_proj = _gate_inputs(net, net["embedding"][row_no], h, gates)
        if "r" in gates:
            r, z = (_sigmoid(x_proj[gate] + h_proj[gate]) for gate in "rz")
            c = np.tanh(x_proj["c"] + r * h_proj["c"])
            if steps is not None:
                steps.append((row_no, h, r, z, c, h_proj["c"]))
            h = c + z * (h - c)
        elif "f" in gates:
            i, f, o = (_sigmoid(x_proj[gate] + h_proj[gate]) for gate in "ifo")
            cell = f * cell + i * np.tanh(x_proj["c"] + h_proj["c"])
            h = o * np.tanh(cell)
        else:
            h = np.tanh(x_proj["c"] + h_proj["c"])
    return h, float(_sigmoid(net["w_out"][0] @ h + net["b_out"][0, 0]))


def classify_messages(net_weights, model_name, inbox):
    net = load_tensors(net_weights, model_name)
    vocab = {
        row["word"]: row["row_no"]
        for row in net_weights
        if row["model_name"] == model_name and row["word"]
    }
    predictions = []
    for message in deduplicate(inbox, "message_id"):
        token_ids = [vocab[word] for word in words(message["email"]) if word in vocab]
        score = run_network(net, ([0] * 500 + token_ids)[-500:])[1]
        predictions.append(
            (message["message_id"], len(token_ids), score, int(score > 0.5))
        )
    return predictions


def _gru_gradient(net, batch):
    grads = {name: np.zeros_like(values) for name, values in net.items()}
    for row in batch:
        steps = []
        final_h, score = run_network(net, row["token_ids"], steps)
        error = (score - row["label"]) / len(batch)
        grads["w_out"] += error * final_h
        grads["b_out"] += error
        d_h = error * net["w_out"][0]
        for row_no, h, r, z, c, h_proj_c in reversed(steps):
            d_c = d_h * (1 - z) * (1 - c**2)
            d_x_proj = {
                "c": d_c,
                "z": d_h * (h - c) * z * (1 - z),
                "r": d_c * h_proj_c * r * (1 - r),
            }
            d_h_proj, d_h = d_x_proj | {"c": d_c * r}, d_h * z
            for gate in "rzc":
                grads[f"wx_{gate}"] += np.outer(
                    d_x_proj[gate], net["embedding"][row_no]
                )
                grads[f"wh_{gate}"] += np.outer(d_h_proj[gate], h)
                grads[f"bx_{gate}"] += d_x_proj[gate]
                grads[f"bh_{gate}"] += d_h_proj[gate]
                grads["embedding"][row_no] += d_x_proj[gate] @ net[f"wx_{gate}"]
                d_h = d_h + d_h_proj[gate] @ net[f"wh_{gate}"]
    return grads


def federated_average(net, sequences):
    """Train a copy of the GRU on each client for one epoch and return the average, weighted by row count."""
    mean = {name: np.zeros_like(values) for name, values in net.items()}
    for client_id, n_rows in Counter(row["client_id"] for row in sequences).items():
        client_rows = sorted(
            (row for row in sequences if row["client_id"] == client_id),
            key=lambda row: row["seq_id"],
        )
        local_net = net
        for start in range(0, n_rows, 32):
            grads = _gru_gradient(local_net, client_rows[start : start + 32])
            norm = math.sqrt(sum((values**2).sum() for values in grads.values()))
            local_net = {
                name: local_net[name]
                - 0.1 * (5 / norm if norm > 5 else 1) * grads[name]
                for name in local_net
            }
        for name in mean:
            mean[name] += local_net[name] * n_rows / len(sequences)
    return mean


def get_modulus(key_pairs, key_id):
    return next(
        (
            int.from_bytes(key["modulus"])
            for key in key_pairs
            if key["key_id"] == key_id
        ),
        None,
    )


def is_sound(ciphertext, n):
    value = int.from_bytes(ciphertext or b"")
    return value < n * n and math.gcd(value, n) == 1


def decrypt(key_pairs, key_id, ciphertext: int):
    """Decrypt a ciphertext to a signed integer using textbook Paillier."""
    key = next(key for key in key_pairs if key["key_id"] == key_id)
    p = int.from_bytes(key["prime_p"])
    q = int.from_bytes(key["prime_q"])
    n, order = p * q, math.lcm(p - 1, q - 1)
    plaintext = (pow(ciphertext, order, n * n) - 1) // n * pow(order, -1, n) % n
    return plaintext - n if plaintext > n // 2 else plaintext


def compute_encrypted_scores(encrypted_weights, key_pairs, inbox):
    """Return the message id, key id and encrypted score (as an integer) of each distinct message."""
    key_id = encrypted_weights[0]["key_id"]
    n_squared = get_modulus(key_pairs, key_id) ** 2
    model = {
        row["term"]: int.from_bytes(row["ciphertext"]) for row in encrypted_weights
    }
    scores = []
    for message in deduplicate(inbox, "message_id"):
        score = model["(intercept)"]
        for term in terms(message["email"]):
            score = score * model.get(term, 1) % n_squared
        scores.append((message["message_id"], key_id, score))
    return scores
