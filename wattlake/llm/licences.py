"""Licence notice detection using a positional inverted index.

Each template is indexed by its anchors: the required words with the highest IDF in the corpus, along with their
offsets. Each anchor found in a document votes for a template start position. Positions that all of a template's anchors
agree on become candidates, which are then verified against the key phrases.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.columns import (
    ascii_lower,
    typed_literal,
    make_struct,
    let,
    null_to_empty,
    words,
)
from wattlake.llm.licence_templates import (
    BASE_PHRASES,
    NOTICE_TEMPLATES,
    LicenceTemplate,
)
from wattlake.llm.rows import with_struct_fields

# Matches a run of digits, letters and non-ASCII characters. Expects lowercased text.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NUM_ANCHORS = 2
# Maximum number of words a key phrase may extend beyond the template's span, to allow for inserted words.
_SLACK = 4

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATES_SCHEMA = (
    "array<struct<label: string, quorum: int, slack: int, phrases: array<string>,"
    " terms: array<struct<word: string, weight: double>>>>"
)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = BASE_PHRASES + NOTICE_TEMPLATES,
) -> DataFrame:
    """Detect licence notices and add ``n_words`` and ``notices``, overwriting any columns with those names.

    Each notice has a ``start`` (the template's zero-based word offset), a ``label`` and a ``score``: the IDF-weighted
    fraction of template words found at their expected positions. Matching ignores ASCII case and punctuation. For
    templates without key phrases, every occurrence is reported regardless of text length. Null text is treated as
    empty. Rows are scanned independently, so ids may be null or duplicated. Empty input returns an empty result.

    The corpus is read twice: once to compute document frequencies and once to match. Text is never shuffled.
    """
    tokens = words(ascii_lower(null_to_empty("text")), _WORD_PATTERN)
    idf = _compute_idf(
        docs,
        tokens,
        {word for template in templates for word in _tokenize(template.text)},
    )
    postings, template_specs = defaultdict(list), []
    for template_id, template in enumerate(templates):
        anchors, spec = _index_template(template, idf)
        template_specs.append(spec)
        for offset, word in anchors.items():
            postings[word].append({"template": template_id, "offset": offset})

    def scan(doc_tokens: Column) -> Column:
        notices = _match_notices(
            doc_tokens, postings, typed_literal(template_specs, _TEMPLATES_SCHEMA)
        )
        return make_struct(n_words=F.size(doc_tokens).cast("long"), notices=notices)

    return with_struct_fields(docs, let(tokens, scan))


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _compute_idf(
    docs: DataFrame, tokens: Column, vocabulary: set[str]
) -> dict[str, float]:
    """Compute each word's smoothed IDF. An empty token is appended to every document to get the document count."""
    doc_terms = F.array_distinct(
        F.filter(tokens, lambda word: word.isin(sorted(vocabulary)))
    )
    doc_freqs = dict(
        docs.select(F.explode(F.array_append(doc_terms, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((doc_freqs.get("", 0) + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _index_template(
    template: LicenceTemplate, idf: Mapping[str, float]
) -> tuple[dict[int, str], dict]:
    """Return a template's anchors by offset (the rarest words of its rarest key phrase) and its verification spec."""
    tokens = _tokenize(template.text)
    phrases = [_tokenize(phrase) for phrase in template.key_phrases] or [tokens]

    def select_anchors(phrase: list[str]) -> dict[int, str]:
        start = next(
            (i for i in range(len(tokens)) if tokens[i : i + len(phrase)] == phrase),
            None,
        )
        if start is None or not phrase:
            raise ValueError(
                f"a key phrase of {template.label} has no words or is not part of its text"
            )
        return dict(
            sorted(enumerate(phrase, start), key=lambda item: -idf[item[1]])[
                :_NUM_ANCHORS
            ]
        )

    anchors = max(
        map(select_anchors, phrases),
        key=lambda phrase_anchors: sum(map(idf.get, phrase_anchors.values())),
    )
    total_idf = sum(idf[word] for word in tokens)
    return anchors, {
        "label": template.label,
        "quorum": len(anchors),
        "slack": _SLACK if template.key_phrases else 0,
        "phrases": [f" {' '.join(phrase)} " for phrase in phrases],
        "terms": [{"word": word, "weight": idf[word] / total_idf} for word in tokens],
    }


def _match_notices(
    tokens: Column, postings: Mapping[str, list[dict]], templates: Column
) -> Column:
    index = typed_literal(postings, _POSTINGS_SCHEMA)

    def get_votes(position: Column) -> Column:
        return F.transform(
            index[tokens[position]],
            lambda posting: make_struct(
                template=posting.template, start=position - posting.offset
            ),
        )

    def select_candidates(votes: Column) -> Column:
        quorum_votes = F.filter(
            votes,
            lambda vote, i: F.get(votes, i + templates[vote.template].quorum - 1)
            == vote,
        )
        return let(
            quorum_votes,
            lambda matches: F.filter(
                matches, lambda match, i: ~match.eqNullSafe(F.get(matches, i - 1))
            ),
        )

    def has_key_phrases(candidate: Column) -> Column:
        template = templates[candidate.template]
        span = F.sequence(
            candidate.start - template.slack,
            candidate.start + F.size(template.terms) - 1 + template.slack,
        )
        passage = F.concat(
            F.lit(" "),
            F.array_join(F.transform(span, lambda i: F.get(tokens, i)), " "),
            F.lit(" "),
        )
        return let(
            passage,
            lambda text: F.forall(
                template.phrases, lambda phrase: text.contains(phrase)
            ),
        )

    def build_notice(candidate: Column) -> Column:
        template = templates[candidate.template]
        weights = F.transform(
            template.terms,
            lambda term, offset: F.when(
                F.get(tokens, candidate.start + offset) == term.word, term.weight
            ).otherwise(0.0),
        )
        score = F.round(
            F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight), 6
        )
        return make_struct(
            start=F.greatest(candidate.start, F.lit(0)).cast("long"),
            label=template.label,
            score=score,
        )

    anchor_positions = F.array_compact(
        F.transform(tokens, lambda word, i: F.when(word.isin(sorted(postings)), i))
    )
    candidates = let(
        F.sort_array(F.flatten(F.transform(anchor_positions, get_votes))),
        select_candidates,
    )
    return F.sort_array(
        F.transform(F.filter(candidates, has_key_phrases), build_notice)
    )
