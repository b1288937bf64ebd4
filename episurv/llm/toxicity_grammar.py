"""A weighted pattern grammar for abusive clauses, composed from five finite-state transducers.

Words are first mapped to symbols. The insult and threat transducers may each tag a word as a match; the negation
and reported-speech transducers down-weight matches in their scope; the target transducer accepts exactly one match
and weights it by whether the clause addresses someone. A clause's score is therefore the sum over its matches.
"""

from enum import IntEnum
from functools import reduce

from episurv.llm.transducers import Arc, PathScorer, Transducer


class Symbol(IntEnum):
    """Token categories of the grammar. The last three are emitted only by transducers."""

    WORD = 0
    BREAK = 1
    NEW_LINE = 2
    PAUSE = 3
    INSULT = 4
    EPITHET = 5
    ARTICLE = 6
    VIOLENCE = 7
    INTENT = 8
    PLEDGE = 9
    WRITER = 10
    BYSTANDER = 11
    TARGET = 12
    NEGATION = 13
    OPINION = 14
    REPORT = 15
    QUOTE = 16
    ABUSE = 17
    DISPRAISE = 18
    THREAT = 19


# Built-in English words and punctuation, available before any training.
SEED_WORDS = {
    Symbol.BREAK: ". ! ? ; but however",
    Symbol.NEW_LINE: "¶",
    Symbol.PAUSE: ", : —",
    Symbol.INSULT: "asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron morons scum "
    "scumbag",
    Symbol.EPITHET: "dumb pathetic stupid worthless",
    Symbol.ARTICLE: "a an another my our that the these this those",
    Symbol.VIOLENCE: "beat burn choke destroy hurt kill murder punch shoot stab strangle",
    Symbol.INTENT: "go going gonna just please shall should wanna want will",
    Symbol.PLEDGE: "i'd i'll we'll",
    Symbol.WRITER: "i i'm i've we we're we've",
    Symbol.BYSTANDER: "he he'll she she'll somebody someone they they'll",
    Symbol.TARGET: "u ya you you'll you're your yourself yourselves",
    Symbol.NEGATION: "ain't aren't didn't don't hardly isn't never no nobody not wasn't weren't won't wouldn't",
    Symbol.OPINION: "believe fear know mean say saying think thinks worry",
    Symbol.REPORT: "alleged called calls claimed claims quoted reported said says shouted told tweeted wrote yelled",
    Symbol.QUOTE: '" « » “ ” „',
}
MATCH_SYMBOLS = (Symbol.ABUSE, Symbol.DISPRAISE, Symbol.THREAT)

# Number of words after a negation that are in its scope. No other cue has a longer scope.
NEGATION_SCOPE = 4
# Maximum number of ordinary words between a subject and its verb.
SUBJECT_SCOPE = 2
NEGATION_WEIGHT = 0.05
REPORTED_SPEECH_WEIGHT = 0.1
NO_INTENT_VIOLENCE_WEIGHT = 0.4
IMPERSONAL_VIOLENCE_WEIGHT = 0.02
# Match weights, keyed by match type and whether the clause has a target.
MATCH_WEIGHTS = {
    (Symbol.ABUSE, False): 1.0,
    (Symbol.ABUSE, True): 3.0,
    (Symbol.DISPRAISE, False): 0.15,
    (Symbol.DISPRAISE, True): 3.0,
    (Symbol.THREAT, False): 0.05,
    (Symbol.THREAT, True): 5.0,
}


def build_transducers() -> list[Transducer]:
    """Return the grammar's transducers in the order they are applied to a clause."""
    return [
        _build_insult_transducer(),
        _build_threat_transducer(),
        _build_negation_transducer(),
        _build_reported_speech_transducer(),
        _build_target_transducer(),
    ]


def build_clause_grammar() -> PathScorer:
    """Compose the transducers from ``build_transducers`` into a clause scorer."""
    composed = reduce(
        lambda acc, transducer: acc.compose(transducer, list(Symbol)),
        build_transducers(),
    )
    return PathScorer(composed, list(Symbol), MATCH_SYMBOLS)


def _build_insult_transducer() -> Transducer:
    """Tag insults and epithets as candidate matches.

    An epithet after an article, as in 'a stupid bug', is tagged ``DISPRAISE`` rather than ``ABUSE``.
    """
    arcs = {
        (state, symbol): [Arc(symbol, symbol == Symbol.ARTICLE)]
        for state in (False, True)
        for symbol in Symbol
    }
    for after_article in (False, True):
        arcs[after_article, Symbol.INSULT].append(Arc(Symbol.ABUSE, False))
        arcs[after_article, Symbol.EPITHET].append(
            Arc(Symbol.DISPRAISE if after_article else Symbol.ABUSE, False)
        )
    return Transducer(False, arcs, {False: 1.0, True: 1.0})


def _build_threat_transducer() -> Transducer:
    """Tag violent words as candidate matches, at full weight once a person has stated an intent.

    The weight is lower without intent or in an imperative, and near zero if the subject is not a person. An integer
    state is the number of words still allowed between the last personal subject and its verb.
    """
    scope_states = range(SUBJECT_SCOPE + 1)
    state_weights = dict.fromkeys(
        ["opening", *scope_states], NO_INTENT_VIOLENCE_WEIGHT
    ) | {"thing": IMPERSONAL_VIOLENCE_WEIGHT, "intent": 1.0}
    arcs = {}
    for state, weight in state_weights.items():
        default_state = state - 1 if state in scope_states[1:] else "thing"
        transitions = dict.fromkeys(
            [Symbol.WRITER, Symbol.BYSTANDER, Symbol.TARGET], SUBJECT_SCOPE
        )
        transitions |= dict.fromkeys(
            [Symbol.BREAK, Symbol.NEW_LINE, Symbol.PAUSE, Symbol.QUOTE], "opening"
        )
        transitions |= {
            Symbol.PLEDGE: "intent",
            Symbol.INTENT: "thing" if state == "thing" else "intent",
        }
        for symbol in Symbol:
            next_state = (
                "intent"
                if state == "intent"
                else transitions.get(symbol, default_state)
            )
            arcs[state, symbol] = [
                Arc(
                    symbol,
                    (
                        "thing"
                        if symbol in (Symbol.OPINION, Symbol.REPORT)
                        else next_state
                    ),
                )
            ]
        arcs[state, Symbol.VIOLENCE].append(
            Arc(Symbol.THREAT, arcs[state, Symbol.VIOLENCE][0].to, weight)
        )
    return Transducer("opening", arcs, dict.fromkeys(state_weights, 1.0))


def _build_negation_transducer() -> Transducer:
    """Down-weight matches in the scope of a negation.

    An integer state is the number of words left in the scope, which ends early at a pause or a new target.
    A negated opinion or reporting verb, as in "I don't think", negates everything up to the next pause.
    """
    default_transitions = {
        remaining: remaining - 1 for remaining in range(1, NEGATION_SCOPE + 1)
    } | {"denied": "denied"}
    arcs = {(0, Symbol.NEGATION): [Arc(Symbol.NEGATION, NEGATION_SCOPE)]}
    for state, default_state in default_transitions.items():
        transitions = {
            Symbol.PAUSE: 0,
            Symbol.OPINION: "denied",
            Symbol.REPORT: "denied",
        }
        transitions |= (
            {}
            if state == "denied"
            else {Symbol.TARGET: 0, Symbol.NEGATION: NEGATION_SCOPE}
        )
        for symbol in Symbol:
            arcs[state, symbol] = [
                Arc(
                    symbol,
                    transitions.get(symbol, default_state),
                    NEGATION_WEIGHT if symbol in MATCH_SYMBOLS else 1.0,
                )
            ]
    return Transducer(0, arcs, dict.fromkeys([0, *default_transitions], 1.0))


def _build_reported_speech_transducer() -> Transducer:
    """Down-weight matches inside quotation marks or after a reporting verb whose subject is not the writer.

    An integer state is the number of words still allowed between a first-person subject and its verb.
    """
    scope_states = range(SUBJECT_SCOPE + 1)
    arcs = {
        (state, symbol): [Arc(symbol, "own")]
        for state in scope_states
        for symbol in Symbol
    }
    arcs |= {
        (state, filler): [Arc(filler, state - 1)]
        for state in scope_states[1:]
        for filler in (Symbol.WORD, Symbol.INTENT)
    }
    arcs |= {
        (state, Symbol.WRITER): [Arc(Symbol.WRITER, SUBJECT_SCOPE)]
        for state in ("own", *scope_states)
    }
    arcs |= {
        (state, Symbol.QUOTE): [Arc(Symbol.QUOTE, "quoted")]
        for state in ("own", "reported", *scope_states)
    }
    arcs["own", Symbol.REPORT] = [Arc(Symbol.REPORT, "reported")]
    arcs["quoted", Symbol.QUOTE] = [Arc(Symbol.QUOTE, "own")]
    arcs |= {
        (state, match): [Arc(match, state, REPORTED_SPEECH_WEIGHT)]
        for state in ("reported", "quoted")
        for match in MATCH_SYMBOLS
    }
    return Transducer(
        "own", arcs, dict.fromkeys(("own", "reported", "quoted", *scope_states), 1.0)
    )


def _build_target_transducer() -> Transducer:
    """Accept paths with exactly one match, weighted by match type and whether the clause has a target.

    The state holds the match seen so far, if any, and whether a target was seen. A second match rejects the path.
    """
    final_weights = {(None, False): 0.0, (None, True): 0.0} | MATCH_WEIGHTS
    arcs = {}
    for seen_match, has_target in final_weights:
        arcs[(seen_match, has_target), Symbol.TARGET] = [
            Arc(Symbol.TARGET, (seen_match, True))
        ]
        for match in MATCH_SYMBOLS:
            arcs[(seen_match, has_target), match] = (
                [Arc(match, (match, has_target))] if seen_match is None else []
            )
    return Transducer((None, False), arcs, final_weights)
