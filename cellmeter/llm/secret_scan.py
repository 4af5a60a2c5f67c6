"""Credential detection and redaction using regexes and a randomness classifier.

Three regexes match assignments to sensitive key names, access key ids and long hexadecimal strings.
Other long tokens are scored by two character-level Markov models, one for random strings and one for
identifiers, and are flagged if they are much more likely under the first. Scanning needs no shuffle.
"""

import re
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.texts import batched_udf, merge_spans, utf8

# Secret kind -> (regex whose first group captures the secret, minimum secret length).
PATTERNS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}

ALPHABET = string.ascii_letters + string.digits + "+/_-"

_START_SYMBOL = "^"
_BYTE_TO_SYMBOL = bytes(
    ALPHABET.find(chr(byte)) % (len(ALPHABET) + 1) for byte in range(256)
)
_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
_BACKOFF_WEIGHT = 32.0


@dataclass(frozen=True)
class SecretModel:
    """Trigram classifier: ``log_ratios[a, b, c]`` is the random-to-identifier log ratio of P(c | a, b).

    A token is a secret if its log ratios sum to at least ``min_evidence`` and ``min_rate`` per character.
    """

    log_ratios: np.ndarray
    min_evidence: float = 15.0
    min_rate: float = 0.6

    def log_likelihood_ratio(self, token: str) -> float:
        """Score a token over ``ALPHABET``, in nats. Positive values mean the random model fits better."""
        symbols = _encode_symbols(2 * _START_SYMBOL + token)
        return float(self.log_ratios[symbols[:-2], symbols[1:-1], symbols[2:]].sum())

    def looks_random(self, token: str) -> bool:
        """Return whether a token scores as random. False if it has no letters or too few distinct characters."""
        unique_chars = set(token)
        if len(unique_chars) < 6 or unique_chars.isdisjoint(string.ascii_letters):
            return False
        return self.log_likelihood_ratio(token) >= max(
            self.min_evidence, self.min_rate * len(token)
        )

    def spans(self, text: str, with_names: bool = False) -> list[tuple[str, int, int]]:
        """Return each secret's ``(kind, start, end)`` in code points, sorted by start and then by kind.

        Kinds follow ``PATTERNS`` order, with ``random`` last. A ``random`` span is omitted if regex
        matches cover the whole token. An assignment's span is its value, or the full match including
        the key name if ``with_names`` is set. The minimum length always applies to the value alone.
        """
        secret_spans = [
            (kind, *match.span(0 if with_names else 1))
            for kind, (pattern, min_length) in PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        ]
        covered = np.zeros(len(text), bool)
        for _, start, end in secret_spans:
            covered[start:end] = True
        secret_spans += [
            ("random", *match.span())
            for match in _TOKEN_PATTERN.finditer(text)
            if self.looks_random(match[0])
            and not covered[match.start() : match.end()].all()
        ]
        return sorted(secret_spans, key=lambda span: span[1])

    def redacted(self, text: str, marker: str) -> str | None:
        """Replace each merged secret span with ``marker``, or return None if the text has no secrets."""
        if not (spans := self.spans(text)):
            return None
        starts, ends = merge_spans(*np.array([span[1:] for span in spans]).T)
        return marker.join(
            text[start:end]
            for start, end in zip([0, *ends], [*starts, None], strict=True)
        )


def train_secret_model(samples: DataFrame, **thresholds: float) -> SecretModel:
    """Train both second-order Markov models on all ``sample, is_random`` rows.

    Only character trigram counts are collected to the driver. Rows with nulls and characters outside
    ``ALPHABET`` are dropped. A class with no samples gets a uniform character distribution.
    """
    padded = F.concat(
        F.lit(2 * _START_SYMBOL), F.regexp_replace("sample", f"[^{ALPHABET}]", "")
    )
    trigrams = (
        samples.dropna(subset=["sample", "is_random"])
        .select(
            F.col("is_random").cast("int").alias("label"),
            F.explode(F.regexp_extract_all(padded, F.lit("(?=(...))"))).alias("triple"),
        )
        .groupBy("label", "triple")
        .count()
        .toArrow()
    )
    counts = np.zeros((2, len(ALPHABET) + 1, len(ALPHABET) + 1, len(ALPHABET)))
    symbols = _encode_symbols("".join(trigrams["triple"].to_pylist())).reshape(-1, 3)
    counts[trigrams["label"].to_numpy(), *symbols.T] = trigrams["count"].to_numpy()
    identifier_log_probs, random_log_probs = map(_log_probabilities, counts)
    return SecretModel(
        (random_log_probs - identifier_log_probs).astype(np.float32), **thresholds
    )


def find_secrets(
    docs: DataFrame, model: SecretModel, with_names: bool = False
) -> DataFrame:
    """Return ``doc_id`` and a ``secrets`` array of ``kind, start, end`` for each ``doc_id, text`` row.

    See ``SecretModel.spans``. Null text has no secrets, duplicate rows are scanned separately, and
    other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scan_udf = batched_udf(
        lambda text: broadcast_model.value.spans(
            text.decode(errors="replace"), with_names
        ),
        "array<struct<kind string, start bigint, end bigint>>",
    )
    return docs.select("doc_id", scan_udf(utf8("text")).alias("secrets"))


def redact_secrets(
    docs: DataFrame, model: SecretModel, marker: str = "[SECRET]"
) -> DataFrame:
    """Replace every secret in ``text`` with ``marker``, preserving all rows and columns.

    The ``n_chars`` column, if present, is updated to match. Rows without secrets, including those
    with null text, are unchanged.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    redact_udf = batched_udf(
        lambda text: broadcast_model.value.redacted(
            text.decode(errors="replace"), marker
        ),
        "string",
    )
    redacted_docs = docs.select(
        F.struct("*").alias("row"), redact_udf(utf8("text")).alias("redacted")
    )
    updated_row = F.col("row").withField("text", F.coalesce("redacted", "row.text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField(
            "n_chars", F.coalesce(n_chars, "row.n_chars")
        )
    return redacted_docs.select(updated_row.alias("row")).select("row.*")


def _encode_symbols(text: str) -> np.ndarray:
    return np.frombuffer(text.encode().translate(_BYTE_TO_SYMBOL), np.uint8)


def _log_probabilities(triples: np.ndarray) -> np.ndarray:
    """Compute log P(c | a, b) from trigram counts, backing off to lower orders for rare contexts."""
    probabilities = 1 / len(ALPHABET)
    for counts in (triples.sum(axis=(0, 1)), triples.sum(axis=0), triples):
        context_counts = counts.sum(axis=-1, keepdims=True)
        probabilities = (counts + _BACKOFF_WEIGHT * probabilities) / (
            context_counts + _BACKOFF_WEIGHT
        )
    return np.log(probabilities)
