"""A small causal self-attention model over classes of tokens, in numpy, with gradients written out.

For every class the model learns a query, a key, a value and a direct vector. At each place a class looks
back over its window, itself included: its query is compared with all keys, plus a learned weight for
their distance, and the values are averaged accordingly. That and the direct vector predict the next class:
first its group, then the class among those of the group, so that few numbers are computed for many classes.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

Weights = dict[str, np.ndarray]

#: Places a window has, and how many of them a later window of a text sees again before it scores.
WINDOW = 32
OVERLAP = 8
#: Classes of a group.
GROUP = 32
#: Windows that are computed at once.
STRIP = 256

#: Exponents are held within this bound, so that sums of their powers neither overflow nor vanish.
BOUND = np.float32(40)

_BEFORE = np.tril(np.ones((WINDOW, WINDOW), np.float32))
_DISTANCE = np.maximum(np.arange(WINDOW)[:, None] - np.arange(WINDOW), 0)


def new_weights(shares: np.ndarray, width: int = 32, seed: int = 0) -> Weights:
    """Weights of an untrained model, which predicts each class by its share; their number is a multiple of GROUP."""
    rng = np.random.default_rng(seed)
    tables = {name: rng.normal(0, 0.3, (len(shares), width)).astype(np.float32) for name in ("query", "key", "value", "direct")}
    grouped = shares.reshape(-1, GROUP)
    groups = grouped.sum(1)
    rest = {
        "distance": np.zeros(WINDOW),
        "group": np.zeros((width, len(groups))),
        "group_bias": np.log(groups),
        "member": np.zeros((len(groups), width, GROUP)),
        "member_bias": np.log(grouped / groups[:, None]),
    }
    return tables | {name: w.astype(np.float32) for name, w in rest.items()}


def windows_of(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, scored) of all windows over texts of these lengths that stand in a row, a window a line.

    Each place of a text is scored in exactly one window: the first holds WINDOW new places, later ones
    start with OVERLAP old ones for context. Lines of short windows repeat the last place, not scored.
    """
    step = WINDOW - OVERLAP
    counts = 1 + np.maximum(-(-(lengths - WINDOW) // step), 0)
    text = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    inside = number[:, None] * step + np.arange(WINDOW)
    scored = (inside < lengths[text, None]) & ((number[:, None] == 0) | (np.arange(WINDOW) >= OVERLAP))
    first = np.cumsum(lengths) - lengths
    return first[text, None] + np.minimum(inside, lengths[text, None] - 1), scored


def _row_sums(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis, by a matrix product, which is faster for short rows."""
    return (x.reshape(-1, x.shape[-1]) @ np.ones(x.shape[-1], x.dtype)).reshape(*x.shape[:-1], 1)


def _powers(x: np.ndarray) -> np.ndarray:
    """e to the power of each number of `x`, which is overwritten."""
    return np.exp(np.clip(x, -BOUND, BOUND, out=x), out=x)


def _attend(w: Weights, seen: np.ndarray) -> tuple[np.ndarray, ...]:
    query, key, value, direct = (w[name].take(seen, 0) for name in ("query", "key", "value", "direct"))
    looks = query @ key.transpose(0, 2, 1)
    looks *= np.float32(query.shape[2] ** -0.5)
    looks = _powers(looks)
    looks *= _powers(w["distance"][_DISTANCE]) * _BEFORE
    looks /= _row_sums(looks)
    direct += looks @ value
    return query, key, value, looks, direct


def _choose(guess: np.ndarray, right: np.ndarray, learn: int) -> np.ndarray:
    """The log chance of each line's right column. To learn from so many places, `guess` becomes its gradient."""
    place = np.arange(len(guess))
    guess = _powers(guess)
    total = _row_sums(guess)
    logs = np.log(guess[place, right] / total[:, 0])
    if learn:
        guess /= total
        guess[place, right] -= 1
        guess /= np.float32(learn)
    return logs


def _predict(w: Weights, state: np.ndarray, following: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray | None, Weights]:
    """The log chance of each following class and, to learn, gradients of their mean loss by state and by weights."""
    group, member = np.divmod(following, GROUP)
    n = len(state) if learn else 0
    guess = state @ w["group"] + w["group_bias"]
    logs = _choose(guess, group, n)
    d_state, found = None, {}
    if learn:
        d_state = guess @ w["group"].T
        found = {"group": state.T @ guess, "group_bias": guess.sum(0)}
        found |= {name: np.zeros_like(w[name]) for name in ("member", "member_bias")}
    # Places whose next class is of one group stand together, so that each group is a slice.
    order = np.argsort(group.astype(np.uint8 if len(w["member"]) <= 256 else np.int64), kind="stable")
    state, guess = state.take(order, 0), np.empty((len(state), GROUP), state.dtype)
    borders = np.cumsum([0, *np.bincount(group, minlength=len(w["member"]))]).tolist()
    parts = [(g, slice(i, j)) for g, (i, j) in enumerate(pairwise(borders)) if i < j]
    for g, part in parts:
        np.matmul(state[part], w["member"][g], out=guess[part])
        guess[part] += w["member_bias"][g]
    logs[order] += _choose(guess, member[order], n)
    if learn:
        back = np.empty_like(state)
        for g, part in parts:
            found["member"][g], found["member_bias"][g] = state[part].T @ guess[part], guess[part].sum(0)
            np.matmul(guess[part], w["member"][g].T, out=back[part])
        d_state[order] += back
    return logs, d_state, found


def log_chances(w: Weights, seen: np.ndarray, following: np.ndarray, scored: np.ndarray) -> np.ndarray:
    """Natural logarithm of the chance of each scored following class, in order; all arrays have a window a line."""
    found = [np.empty(0, np.float32)]
    for i in range(0, len(seen), STRIP):
        chosen = scored[i : i + STRIP]
        found.append(_predict(w, _attend(w, seen[i : i + STRIP])[-1][chosen], following[i : i + STRIP][chosen], False)[0])
    return np.concatenate(found)


def gradients(w: Weights, seen: np.ndarray, following: np.ndarray) -> tuple[float, Weights]:
    """(mean loss, its gradient) over all places of full windows."""
    query, key, value, looks, state = _attend(w, seen)
    width = state.shape[2]
    logs, d_state, found = _predict(w, state.reshape(-1, width), following.ravel(), True)
    d_state = d_state.reshape(state.shape)
    d_looks = d_state @ value.transpose(0, 2, 1)
    d_looks -= (d_looks * looks).sum(-1, keepdims=True)
    d_looks *= looks
    scale = np.float32(width**-0.5)
    by_place = {
        "query": d_looks @ key * scale,
        "key": d_looks.transpose(0, 2, 1) @ query * scale,
        "value": looks.transpose(0, 2, 1) @ d_state,
        "direct": d_state,
    }
    order = np.argsort(seen.ravel(), kind="stable")
    classes, first = np.unique(seen.ravel()[order], return_index=True)
    for name, d in by_place.items():
        found[name] = np.zeros_like(w[name])
        found[name][classes] = np.add.reduceat(d.reshape(-1, width)[order], first)
    return -float(logs.mean()), found | {"distance": np.bincount(_DISTANCE.ravel(), d_looks.sum(0).ravel(), WINDOW)}


def train(w: Weights, seen: np.ndarray, following: np.ndarray, rate: float = 0.02, batch: int = 16) -> Weights:
    """The weights after one pass over the windows with Adam; the rate falls to a tenth on the way."""
    w = {name: x.copy() for name, x in w.items()}
    mean, square = ({name: np.zeros_like(x) for name, x in w.items()} for _ in range(2))
    steps = -(-len(seen) // batch)
    for step in range(steps):
        _, found = gradients(w, seen[step::steps], following[step::steps])
        here = rate * (1 - 0.9 * step / steps)
        for name, g in found.items():
            mean[name] += 0.1 * (g - mean[name])
            square[name] += 0.01 * (g * g - square[name])
            change = mean[name] / (1 - 0.9 ** (step + 1)) / (np.sqrt(square[name] / (1 - 0.99 ** (step + 1))) + 1e-8)
            w[name] -= (here * change).astype(np.float32)
    return w
