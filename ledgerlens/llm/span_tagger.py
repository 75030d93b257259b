"""A character tagger: bidirectional LSTM with a linear-chain CRF, in numpy.

Characters are read as classes (letter, digit, each common punctuation mark), so the
model learns shapes, not words.  Each kind of span has a label for its first character
and one for the others; the CRF forbids a span that has no beginning.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 96
HIDDEN = 16
_MARKS = " \n@.-+()_%:=/\"',;#*&|!"
CLASSES = len(_MARKS) + 4
PADDING = CLASSES - 1


def character_classes(text: str) -> np.ndarray:
    """The class of every character: small letter, capital, digit, one per mark, anything else."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return _CLASS_OF[np.minimum(codes, 0x250)]


def _class_table() -> np.ndarray:
    table = np.zeros(0x251, dtype=np.int64)
    for code in range(0x250):
        c = chr(code)
        table[code] = 2 if "0" <= c <= "9" else 1 if c.isupper() else 3 + _MARKS.index(c) if c in _MARKS else 0
    return table


_CLASS_OF = _class_table()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1.0)


@dataclass
class SpanTagger:
    """Weights by name; the first axis of the LSTM's is the reading direction."""

    kinds: tuple[str, ...]
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, kinds: tuple[str, ...], seed: int = 3) -> SpanTagger:
        random, labels = np.random.default_rng(seed), 2 * len(kinds) + 1
        weights = {
            "read": random.normal(0, 0.3, (2, CLASSES, 4 * HIDDEN)),
            "recur": random.normal(0, HIDDEN**-0.5, (2, HIDDEN, 4 * HIDDEN)),
            "emit": random.normal(0, 0.2, (2 * HIDDEN, labels)),
            "bias": np.zeros(labels),
            "follow": np.zeros((labels, labels)),
        }
        weights["read"][:, :, HIDDEN : 2 * HIDDEN] += 1.0  # remember at first
        return cls(kinds, {name: w.astype(np.float32) for name, w in weights.items()})

    def allowed(self) -> np.ndarray:
        """0 where one label may follow another, else a large negative number."""
        labels = 2 * len(self.kinds) + 1
        table = np.zeros((labels, labels), dtype=np.float32)
        for inner in range(2, labels, 2):  # label 2k + 1 begins a span of kind k, label 2k + 2 goes on
            table[:, inner] = -1e4
            table[[inner - 1, inner], inner] = 0
        return table

    def read(self, windows: np.ndarray) -> tuple[np.ndarray, list]:
        """Label scores of every character (windows x length x labels), and what training needs."""
        w, (count, length) = self.weights, windows.shape
        both = np.stack([windows, windows[:, ::-1]])
        hidden = np.zeros((2, count, HIDDEN), dtype=np.float32)
        cell, states, kept = np.zeros_like(hidden), [], []
        for t in range(length):
            gates = np.stack([w["read"][side][both[side, :, t]] for side in (0, 1)]) + hidden @ w["recur"]
            opened = _sigmoid(gates[..., : 3 * HIDDEN])
            take, keep, show = np.split(opened, 3, axis=-1)
            new = np.tanh(gates[..., 3 * HIDDEN :])
            before, cell = (hidden, cell), keep * cell + take * new
            shown = np.tanh(cell)
            hidden = show * shown
            states.append(hidden)
            kept.append((before, take, keep, show, new, shown))
        stacked = np.stack(states, axis=2)
        features = np.concatenate([stacked[0], stacked[1][:, ::-1]], axis=-1)
        return features @ w["emit"] + w["bias"], [both, kept, features]

    def labels(self, windows: np.ndarray) -> np.ndarray:
        """The best allowed sequence of labels for each window."""
        scores, _ = self.read(windows)
        follow = self.weights["follow"] + self.allowed()
        best, back = scores[:, 0].copy(), []
        best[:, 2::2] -= 1e4
        for t in range(1, windows.shape[1]):
            options = best[:, :, None] + follow
            back.append(options.argmax(axis=1))
            best = options.max(axis=1) + scores[:, t]
        path = [best.argmax(axis=1)]
        for pointers in reversed(back):
            path.append(pointers[np.arange(len(windows)), path[-1]])
        return np.stack(path[::-1], axis=1)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slope of the mean negative log likelihood of ``labels``."""
        w, (count, length) = self.weights, windows.shape
        scores, (both, kept, features) = self.read(windows)
        follow = w["follow"] + self.allowed()

        def total(x: np.ndarray, axis: int) -> np.ndarray:
            top = x.max(axis=axis, keepdims=True)
            return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

        ahead, behind = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
        for t in range(1, length):
            ahead.append(total(ahead[-1][:, :, None] + follow, 1) + scores[:, t])
        for t in range(length - 1, 0, -1):
            behind.append(total(follow + (scores[:, t] + behind[-1])[:, None, :], 2))
        ahead, behind = np.stack(ahead, axis=1), np.stack(behind[::-1], axis=1)
        whole = total(ahead[:, -1], 1)[:, None, None]
        slope = np.exp(ahead + behind - whole)
        pairs = np.exp(ahead[:, :-1, :, None] + follow + (scores + behind)[:, 1:, None, :] - whole[..., None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
        slope[np.arange(count)[:, None], np.arange(length), labels] -= 1
        slope /= count
        found = {"follow": pairs / count, "bias": slope.sum(axis=(0, 1)), "emit": np.einsum("ntf,ntl->fl", features, slope)}
        down = slope @ w["emit"].T
        down = np.stack([down[..., :HIDDEN], down[:, ::-1, HIDDEN:]])
        read, recur = np.zeros_like(w["read"]), np.zeros_like(w["recur"])
        to_hidden = np.zeros((2, count, HIDDEN), dtype=np.float32)
        to_cell = np.zeros_like(to_hidden)
        for t in range(length - 1, -1, -1):
            (hidden, cell), take, keep, show, new, shown = kept[t]
            to_hidden = to_hidden + down[:, :, t]
            to_cell = to_cell + to_hidden * show * (1 - shown**2)
            gates = np.concatenate(
                [to_cell * new * take * (1 - take), to_cell * cell * keep * (1 - keep), to_hidden * shown * show * (1 - show), to_cell * take * (1 - new**2)], axis=-1
            )
            recur += hidden.transpose(0, 2, 1) @ gates
            for side in (0, 1):
                read[side] += np.eye(CLASSES, dtype=np.float32)[both[side, :, t]].T @ gates[side]
            to_hidden, to_cell = gates @ w["recur"].transpose(0, 2, 1), to_cell * keep
        return found | {"read": read, "recur": recur}


def train_tagger(examples: list[tuple[str, list[tuple[str, int, int]]]], kinds: tuple[str, ...], steps: int = 250, batch: int = 48, rate: float = 0.03, seed: int = 3) -> SpanTagger:
    """Fit a tagger to texts of at most ``WINDOW`` characters with labelled spans ``(kind, start, end)``."""
    tagger = SpanTagger.untrained(kinds, seed)
    windows = np.full((len(examples), WINDOW), PADDING)
    labels = np.zeros((len(examples), WINDOW), dtype=np.int64)
    for row, (text, spans) in enumerate(examples):
        windows[row, : len(text)] = character_classes(text)
        for kind, start, end in spans:
            labels[row, start:end] = 2 * kinds.index(kind) + 2
            labels[row, start] -= 1
    random = np.random.default_rng(seed)
    mean = {name: np.zeros_like(w) for name, w in tagger.weights.items()}
    spread = {name: np.zeros_like(w) for name, w in tagger.weights.items()}
    for step in range(1, steps + 1):
        chosen = random.integers(0, len(examples), size=batch)
        slopes = tagger.gradients(windows[chosen], labels[chosen])
        scale = min(1.0, 5.0 / (1e-9 + float(np.sqrt(sum((g**2).sum() for g in slopes.values())))))
        pace = rate * (1 - 0.9 * step / steps)
        for name, slope in slopes.items():
            slope = slope.astype(np.float32) * scale
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            spread[name] = 0.99 * spread[name] + 0.01 * slope**2
            tagger.weights[name] -= pace * (mean[name] / (1 - 0.9**step)) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-6)
    return tagger
