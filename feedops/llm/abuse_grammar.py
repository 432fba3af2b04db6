"""Grammar for detecting abusive clauses, composed from five small weighted finite-state transducers.

A symbol is a set of tags, initially just the class of a word or punctuation token. Each transducer consumes the output
of the previous one and may add tags and attach weights to the arc. Weights are named so that they can be fitted to
labelled data, and are summed along a path. A clause's score is the total weight of its path.
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import reduce

# English words and punctuation by token class. Insults learned from labelled data are added as the class 'learnt'.
WORD_CLASSES = {
    "insult": "asshole bastard bitch clown clowns coward cretin disgusting dumb dumbass fool fools freak idiot idiotic "
    "idiots imbecile jerk loser losers moron moronic morons pathetic scum scumbag stupid trash ugly vermin worthless",
    "violence": "beat burn choke destroy die drown hang hanged hurt kill killed murder punch shoot shot stab strangle",
    "intent": "deserve deserves going gonna hope i'll must should wanna want we'll will",
    "target": "everyone he he's her him people she she's them they they're u ur you you're your",
    "self": "yourself yourselves",
    "negation": "ain't aren't can't cannot don't hardly isn't never no nobody not shouldn't wasn't won't wouldn't",
    "report": "according accused alleged called calls claimed claims quoted reported said says threatened told wrote",
    "turn": ", although but however yet",
    "quote": '"',
    "stop": ". ! ? ;",
}
TOKEN_CLASSES = ["other", "line_end", "learnt", *WORD_CLASSES]

# Prior weights in log odds. A clause scoring `DECISION_BOUNDARY_WEIGHT`, such as a single insult, has a 50% probability
# of being abusive. The same insult is abusive when it targets a person, and not when it is negated or reported.
DECISION_BOUNDARY_WEIGHT = 4.0
PRIOR_WEIGHTS = {
    "insult": 4.0,
    "learnt": 4.0,
    "aimed_insult": 3.0,
    "negated_insult": 0.0,
    "reported_insult": 0.5,
    "threat": 1.0,
    "aimed_threat": 6.0,
    "negated_threat": 0.0,
    "reported_threat": 0.5,
}

# Number of words in scope after a negation or intent word, and the maximum distance between an attack and its target.
SCOPE_WORDS = 4

Symbol = frozenset[str]
Arc = tuple[Hashable, Symbol, tuple[str, ...]]

_CLAUSE_END_CLASSES = {"stop", "line_end"}
_SCOPE_END_CLASSES = {"turn", *_CLAUSE_END_CLASSES}


@dataclass(frozen=True)
class Transducer:
    """Weighted transducer. `arc(state, symbol)` returns the next state, output symbol and weight names."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with `other`, which consumes this transducer's output. The weights of both are accumulated."""

        def composed_arc(states: tuple, symbol: Symbol) -> Arc:
            first_state, intermediate, first_weights = self.arc(states[0], symbol)
            second_state, output, second_weights = other.arc(states[1], intermediate)
            return (first_state, second_state), output, first_weights + second_weights

        return Transducer((self.start, other.start), composed_arc)


def _reported_speech_transition(state: str, symbol: Symbol) -> Arc:
    """Tag reported speech.

    A quotation extends to its closing quote or the end of the line. A reporting verb's scope extends to the end of
    its clause or the next comma or contrastive conjunction.
    """
    if "quote" in symbol:
        next_state = "own" if state == "quoted" else "quoted"
    elif state == "quoted":
        next_state = "own" if "line_end" in symbol else state
    else:
        next_state = (
            "told"
            if "report" in symbol
            else "own" if symbol & _SCOPE_END_CLASSES else state
        )
    return next_state, symbol if state == "own" else symbol | {"reported"}, ()


def _negation_transition(words_left: int, symbol: Symbol) -> Arc:
    """Tag tokens in the scope of a negation. A second negation within that scope cancels the first."""
    if "negation" in symbol:
        return 0 if words_left else SCOPE_WORDS, symbol, ()
    if symbol & _SCOPE_END_CLASSES or not words_left:
        return 0, symbol, ()
    return words_left - 1, symbol | {"negated"}, ()


def _classify_attack(
    symbol: Symbol, kind: str, weight_name: str
) -> tuple[Symbol, tuple[str, ...]]:
    """Select an attack's weight, and tag it for target matching only if it is neither negated nor reported."""
    for modifier in ("negated", "reported"):
        if modifier in symbol:
            return symbol, (f"{modifier}_{kind}",)
    return symbol | {f"live_{kind}"}, (weight_name,)


def _threat_transition(state: tuple[int, bool], symbol: Symbol) -> Arc:
    """Detect threats: a violence word in the scope of an intent word, or directly followed by a reflexive pronoun."""
    words_left, follows_violence = state
    if ("violence" in symbol and words_left) or ("self" in symbol and follows_violence):
        return (0, False), *_classify_attack(symbol, "threat", "threat")
    words_left = (
        SCOPE_WORDS
        if "intent" in symbol
        else 0 if symbol & _SCOPE_END_CLASSES else max(words_left - 1, 0)
    )
    return (words_left, "violence" in symbol), symbol, ()


def _insult_transition(state: None, symbol: Symbol) -> Arc:
    for weight_name in symbol & {"insult", "learnt"}:
        return state, *_classify_attack(symbol, "insult", weight_name)
    return state, symbol, ()


def _target_transition(state: tuple[str | None, int], symbol: Symbol) -> Arc:
    """Match an attack to a person mentioned shortly before or after it. The state holds whichever came first."""
    pending, words_left = state
    current = {tag.removeprefix("live_") for tag in symbol if tag.startswith("live_")}
    current |= {"person"} if symbol & {"target", "self"} else set()
    if (
        current
        and "person" in (combined := current | {pending})
        and (attack_kinds := combined & {"insult", "threat"})
    ):
        return (None, 0), symbol, (f"aimed_{max(attack_kinds)}",)
    if current:
        return (current.pop(), SCOPE_WORDS), symbol, ()
    return (
        (
            (pending, words_left - 1)
            if words_left > 1 and not symbol & _CLAUSE_END_CLASSES
            else (None, 0)
        ),
        symbol,
        (),
    )


TRANSDUCER_CASCADE = [
    Transducer("own", _reported_speech_transition),
    Transducer(0, _negation_transition),
    Transducer((0, False), _threat_transition),
    Transducer(None, _insult_transition),
    Transducer((None, 0), _target_transition),
]


def compile_grammar() -> list[list[tuple[int, tuple[str, ...]]]]:
    """Compile the cascade into a transition table of `(next state, weight names)` by state and token class.

    Only reachable states are included, and the start state is 0.
    """
    transducer = reduce(Transducer.then, TRANSDUCER_CASCADE)
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = []
    for state in states:
        table.append([])
        for token_class in TOKEN_CLASSES:
            next_state, _, weights = transducer.arc(state, frozenset([token_class]))
            if state_ids.setdefault(next_state, len(states)) == len(states):
                states.append(next_state)
            table[-1].append((state_ids[next_state], weights))
    return table
