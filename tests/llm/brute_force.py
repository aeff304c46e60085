"""Brute-force reference implementations of the corpus queries."""

import base64
import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

from tokenizers import Tokenizer

from dayvane.llm.backoff_automaton import Smoothing

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Base secret kind -> (pattern, capture group to measure, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def in_fold(doc: dict, n_folds: int) -> bool:
    return (
        doc["doc_id"] is not None and zlib.crc32(b"%d" % doc["doc_id"]) % n_folds == 2
    )


def ngrams(words, size: int) -> list[tuple]:
    return list(zip(*(words[offset:] for offset in range(size))))


def url_verdicts(pages: list[dict], rules: list[tuple]):
    for page in pages:
        url_without_scheme = (page["url"] or "").partition("://")[2]
        host, path = re.match("([^/?#]*)([^?#]*)", url_without_scheme).groups()
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if f".{lower(host)}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        rule, verdict = max(matching_rules, default=(0, 0, None, "allow"))[2:]
        yield dict(
            page_id=page["page_id"],
            host=lower(host),
            path=path,
            rule=rule,
            verdict=verdict,
        )


def quality_statistics(docs: list[dict]):
    for doc in docs:
        text = doc["text"] or ""
        words = re.findall(WORD_PATTERN, text)
        lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
        counts = Counter(ngrams(words, 5))
        repeat_starts = (
            pos for pos, ngram in enumerate(ngrams(words, 5)) if counts[ngram] > 1
        )
        n_repeat_words = len(
            {pos + offset for pos in repeat_starts for offset in range(5)}
        )
        yield dict(
            doc_id=doc["doc_id"],
            n_words=len(words),
            word_chars=sum(map(len, words)),
            n_symbols=len(re.findall("[#*$%&|<>]", text)),
            n_dup_lines=len(lines) - len(set(lines)),
            n_repeat_words=n_repeat_words,
            base_failed=len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
        )


def secret_spans(docs: list[dict]):
    for doc in docs:
        spans = sorted(
            (match.start(), rank, kind, match.end())
            for rank, (kind, (pattern, group, min_length)) in enumerate(
                SECRET_PATTERNS.items()
            )
            for match in re.finditer(pattern, doc["text"] or "")
            if len(match[group]) >= min_length
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in spans
        )
        counts = {
            f"n_{kind}": sum(span[2] == kind for span in spans)
            for kind in SECRET_PATTERNS
        }
        yield dict(doc_id=doc["doc_id"], **counts, base_sha256=sha256(serialized_spans))


def repeated_passages(docs: list[dict], size: int = 50):
    first_doc_by_window = {}
    for doc in sorted(docs, key=lambda doc: doc["doc_id"] or 0):
        raw, doc_id = (doc["text"] or "").encode(), doc["doc_id"]
        removal_mask = bytearray(len(raw))
        for pos in range(len(raw) - size + 1) if doc_id is not None else ():
            if first_doc_by_window.setdefault(raw[pos : pos + size], doc_id) < doc_id:
                removal_mask[pos : pos + size] = b"\1" * size
        yield dict(
            doc_id=doc_id,
            n_bytes=len(raw),
            n_removed=sum(removal_mask),
            n_spans=len(re.findall(b"\1+", removal_mask)),
            kept_sha256=sha256(
                bytes(byte for byte, drop in zip(raw, removal_mask) if not drop)
            ),
        )


def load_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def token_round_trips(docs: list[dict]):
    tokenizer = load_tokenizer()
    encoded = tokenizer.encode_batch(
        [doc["text"] or "" for doc in docs], add_special_tokens=False
    )
    for doc, ids in zip(docs, (encoding.ids for encoding in encoded)):
        yield dict(
            doc_id=doc["doc_id"],
            n_tokens=len(ids),
            ids_sha256=sha256(",".join(map(str, ids))),
            decoded_sha256=sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        )


def benchmark_overlap(docs: list[dict], benchmark: list[dict]):
    def tokenize(row: dict) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(row["text"]))

    item_ids_by_ngram = defaultdict(set)
    for item in benchmark:
        for ngram in ngrams(tokenize(item), min(len(tokenize(item)), 10)):
            item_ids_by_ngram[ngram].add(item["item_id"])
    sizes = set(map(len, item_ids_by_ngram))
    for doc in docs:
        words = tokenize(doc)
        matched_positions = set()
        item_ids = set()
        for size in sizes:
            for pos, ngram in enumerate(ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(pos, pos + size))
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        yield dict(
            doc_id=doc["doc_id"],
            n_words=len(words),
            n_hit=len(matched_positions),
            n_items=len(item_ids),
            items_sha256=sha256(",".join(sorted(map(str, item_ids)))),
            contaminated=bool(matched_positions),
        )


def language_model_scores(docs: list[dict], smoothing=Smoothing()):
    """Yield n-gram scores per document. The end token contains a space so no word can equal it."""
    end_token = " end"
    doc_tokens = [
        [*re.findall(WORD_PATTERN, lower(doc["text"])), end_token] for doc in docs
    ]
    train_docs = [
        tokens for doc, tokens in zip(docs, doc_tokens) if not in_fold(doc, 7)
    ]
    counts = Counter(token for tokens in train_docs for token in tokens)
    denominator = counts.total() + len(counts) + 1

    ngram_counts = Counter()
    for tokens in train_docs:
        ngram_counts.update(ngrams(tokens, 1))
        for size in range(2, smoothing.order + 1):
            ngram_counts.update(ngrams([end_token, *tokens], size))

    for doc, tokens in zip(docs, doc_tokens):
        score, padded_tokens = 0.0, (end_token, *tokens)
        for pos, token in enumerate(tokens, start=1):
            probability = (counts[token] + 1) / denominator
            for start in range(pos - 1, max(pos - smoothing.order, -1), -1):
                n_history = ngram_counts[padded_tokens[start:pos]]
                prior = smoothing.strength * max(n_history, 1) ** smoothing.growth
                smoothed_count = (
                    ngram_counts[padded_tokens[start : pos + 1]] + prior * probability
                )
                probability = smoothed_count / (n_history + prior)
            score += math.log10(probability)
        yield dict(
            doc_id=doc["doc_id"],
            held_out=in_fold(doc, 7),
            n_tokens=len(tokens),
            n_known=sum(token in counts for token in tokens),
            train_tokens=denominator - len(counts) - 1,
            base_score=sum(
                math.log10((counts[token] + 1) / denominator) for token in tokens
            ),
            score=score,
        )


def archived_pages(pages: list[dict]):
    page_ids_by_html = defaultdict(set)
    for page in pages:
        page_ids_by_html[page["html"] or ""].add(page["page_id"])
    for page in pages:
        payload = (page["html"] or "").encode()
        canonical_id = max(page_ids_by_html[page["html"] or ""] - {None}, default=None)
        is_revisit = canonical_id != page["page_id"]
        yield dict(
            page_id=page["page_id"],
            payload_bytes=len(payload),
            payload_digest=base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            record_type="revisit" if is_revisit else "response",
            refers_to=canonical_id if is_revisit else None,
        )


def near_duplicate_groups(docs: list[dict], size: int = 2):
    doc_words = [re.findall(WORD_PATTERN, lower(doc["text"])) for doc in docs]
    shingle_sets = [
        set(map(hash, ngrams(words, min(len(words), size)))) for words in doc_words
    ]
    component_by_id = {doc["doc_id"]: {doc["doc_id"]} for doc in docs}
    nodes = [
        (doc["doc_id"], shingles)
        for doc, shingles in zip(docs, shingle_sets)
        if doc["doc_id"] is not None
    ]
    for (left_id, left), (right_id, right) in combinations(
        sorted(nodes, key=lambda row: len(row[1])), 2
    ):
        if (
            left
            and 5 * len(left) >= 4 * len(right)
            and right_id not in component_by_id[left_id]
        ):
            n_shared = len(left & right)
            if 100 * n_shared >= 80 * (len(left) + len(right) - n_shared):
                merged = component_by_id[left_id] | component_by_id[right_id]
                component_by_id |= dict.fromkeys(merged, merged)
    for doc, shingles in zip(docs, shingle_sets):
        doc_id = doc["doc_id"]
        component_id = min(component_by_id[doc["doc_id"]])
        kept = component_id == doc_id
        yield dict(
            doc_id=doc_id,
            n_shingles=len(shingles),
            component_id=component_id,
            kept=kept,
        )
