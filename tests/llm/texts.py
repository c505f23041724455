"""Synthetic text generation and reference helpers for the tests."""

import random
import re

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Characteristic syllables used to generate synthetic text in each language.
SYLLABLES = {
    "en": "th the ing an wh ou ed ly sh".split(),
    "de": "sch ein ung ver ü keit ge ch ß".split(),
    "fr": "eau é oi que ment aux ç le è".split(),
}


def generate_text(seed, num_words, language="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(nodes, has_edge):
    """Map each node to its connected component by comparing all pairs."""
    components = {node: {node} for node in nodes}
    for a in components:
        for b in components:
            if components[a] is not components[b] and has_edge(a, b):
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return components
