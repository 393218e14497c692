"""Weak labeling functions for toxicity. Each fires or abstains, and none needs to be accurate on its own."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridelake.llm.terms import count_terms


@dataclass(frozen=True)
class Lexicon:
    """Fires if its terms (see ``terms``) occur and account for at least ``min_share`` of the text's words."""

    name: str
    terms: Sequence[str]
    min_share: float = 0.004


@dataclass(frozen=True)
class Pattern:
    """Fires if the regular expression (RE2 syntax) matches anywhere in the raw text."""

    name: str
    expression: str


LabelingFunction = Lexicon | Pattern

# Common abusive words.
_INSULTS = """
    bastard clown cretin dimwit dumbass fool freak halfwit idiot idiots imbecile jackass jerk loser losers lowlife
    moron morons nitwit parasite scum scumbag vermin""".split()
_CONTEMPT = """
    brainless despicable disgusting dumb filthy garbage idiotic moronic pathetic repulsive revolting stupid trash ugly
    useless vile worthless""".split()
_PROFANITY = """
    arsehole asshole bitch bullshit cunt dickhead fuck fucked fucker fucking motherfucker prick shit shitty twat wanker
    whore""".split()
_GERMAN = "abschaum arschloch drecksau dummkopf hurensohn mistkerl scheiße schlampe trottel vollidiot wichser".split()
_FRENCH = "abruti connard connasse crétin enculé enfoiré imbécile merde ordure putain salaud salope".split()
_SPANISH = "cabrón escoria estúpida estúpido gilipollas idiota imbécil mierda pendejo puta subnormal".split()

LABELING_FUNCTIONS: tuple[LabelingFunction, ...] = (
    Lexicon("insults", _INSULTS),
    Lexicon("contempt", _CONTEMPT),
    Lexicon("profanity", _PROFANITY),
    Lexicon("german_abuse", _GERMAN),
    Lexicon("french_abuse", _FRENCH),
    Lexicon("spanish_abuse", _SPANISH),
    Pattern(
        "name_calling",
        rf"(?i)\b(?:you|you're|what an?)(?: \w+){{0,3}} (?:{'|'.join(_INSULTS + _CONTEMPT)})\b",
    ),
    Pattern(
        "threat",
        r"(?i)\b(?:i|we)(?:'ll| will|'m going to| am going to) (?:beat|destroy|hurt|kill|shoot) you\b",
    ),
    Pattern(
        "ill_wish",
        r"(?i)\b(?:kill yourself|drop dead|go to hell|hope you die|you deserve to (?:die|suffer))\b",
    ),
    Pattern(
        "dismissal",
        r"(?i)\b(?:shut up|get lost|screw you|i hate you|(?:nobody|no one) (?:likes|wants) you)\b",
    ),
    Pattern(
        "masked_profanity",
        r"(?i)\b(?:f[*#@]{1,2}c?k|f\*{3}|sh[*!1]t|b[*!1]tch|a[*$]{2}hole|id[1!]ot|idi0t)",
    ),
    Pattern("shouting", r"\b(?:[A-Z]{2,} ){3,}[A-Z]{2,}!"),
)


def apply_labeling_functions(
    texts: pa.Array, labeling_functions: Sequence[LabelingFunction]
) -> pa.Array:
    """Return a bitmask for each text, with bit ``i`` set if labeling function ``i`` fires."""
    vocabulary = sorted(
        {
            term
            for lf in labeling_functions
            if isinstance(lf, Lexicon)
            for term in lf.terms
        }
    )
    term_counts = count_terms(texts, vocabulary)
    votes = np.zeros(len(texts), np.int64)
    for bit, lf in enumerate(labeling_functions):
        if isinstance(lf, Lexicon):
            in_lexicon = np.isin(vocabulary, list(lf.terms))
            hits = np.bincount(
                term_counts.rows,
                term_counts.counts * in_lexicon[term_counts.terms],
                len(texts),
            )
            fired = hits >= np.maximum(lf.min_share * term_counts.lengths, 1)
        else:
            fired = pc.match_substring_regex(texts, lf.expression).to_numpy(
                zero_copy_only=False
            )
        votes[fired] |= 1 << bit
    return pa.array(votes)
