"""Synthetic test corpora and simple reference implementations for checking operator output."""

import hashlib
import random
import re
import subprocess
import sys
from pathlib import Path

import pyarrow as pa

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

SYLLABLES = {
    "north": "th ing er ou wh ly st an".split(),
    "south": "ció os ar ñe que ez do an".split(),
    "east": "ка но ли ст вы ж ём ро".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "  two  spaces\n\nand\ttabs  ",
    "ΟΔΟΣ İstanbul straße é ́ no break line\x85\x1f",
    "漢字かな 🙂🙂 \x00 \U0010ffff",
    "it's <|endoftext|> 1234.5 <s> </s> <0x41>",
]


def generate_text(num_words: int, seed: int, language: str = "north") -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words, starts_sentence = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        ends_sentence = rng.random() < 0.1
        words.append((word.title() if starts_sentence else word) + "." * ends_sentence)
        starts_sentence = ends_sentence
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(ids, edges) -> dict:
    """Map each id to the smallest id in its connected component."""
    components = {id_: {id_} for id_ in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {id_: min(members) for id_, members in components.items()}


def summarize_spans(spans, span_types) -> tuple:
    """Return the span count for each type, followed by a SHA-256 digest of the span list."""
    serialized = ",".join(
        f"{span_type}:{start}:{end}" for span_type, start, end in spans
    )
    counts = (sum(span[0] == span_type for span in spans) for span_type in span_types)
    return *counts, hashlib.sha256(serialized.encode()).hexdigest()


def measure_peak_memory_mb(*statements: str) -> float:
    """Run the statements in a new Python process and return its peak resident memory in MB."""
    # Use VmHWM because, unlike ru_maxrss, it is not inherited from the parent process.
    script = "\n".join([*statements, "print(open('/proc/self/status').read())"])
    repo_root = Path(__file__).parents[2]
    result = subprocess.run(
        [sys.executable, "-c", script], cwd=repo_root, capture_output=True, text=True
    )
    assert not result.returncode, result.stderr
    return int(re.search(r"VmHWM:\s*(\d+)", result.stdout)[1]) / 1024
