"""A small character convolutional network in numpy.

It reads one candidate string with the text around it and gives the chance
that the string is a secret. Filters run over character vectors; their
strongest answers before, inside and behind the candidate feed one output.
"""

from __future__ import annotations

import numpy as np

BEFORE, INSIDE, BEHIND = 24, 48, 16
WIDTH = BEFORE + INSIDE + BEHIND
CHARACTERS = 98  # printable ASCII, one for anything else, one for no text
VECTOR, KERNEL, FILTERS = 8, 5, 24


def view(before: str, candidate: str, behind: str) -> np.ndarray:
    """Character numbers of a string of up to ``INSIDE`` characters in its context."""
    text = f"{before[-BEFORE:]:\0>{BEFORE}}{candidate:\0<{INSIDE}}{behind[:BEHIND]:\0<{BEHIND}}"
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    return np.where(points == 0, 97, np.where((points >= 32) & (points < 127), points - 32, 96)).astype(np.uint8)


class SecretModel:
    """Weights, the calibration of the output and the threshold of a finding."""

    REGIONS = ((0, BEFORE), (BEFORE, BEFORE + INSIDE), (BEFORE + INSIDE, WIDTH))

    def __init__(self, seed: int = 11):
        random = np.random.default_rng(seed)
        normal = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)
        self.weights = {
            "vectors": normal(CHARACTERS, VECTOR, scale=0.5),
            "kernel": normal(KERNEL * VECTOR, FILTERS, scale=0.2),
            "bias": np.zeros(FILTERS, np.float32),
            "out": normal(len(self.REGIONS) * FILTERS, scale=0.1),
            "out_bias": np.zeros(1, np.float32),
        }
        self.scale, self.shift, self.threshold = 1.0, 0.0, 1.0

    def _forward(self, views: np.ndarray) -> tuple[np.ndarray, dict]:
        w = self.weights
        padded = np.pad(views, ((0, 0), (KERNEL // 2, KERNEL // 2)), constant_values=CHARACTERS - 1)
        windows = np.lib.stride_tricks.sliding_window_view(padded, KERNEL, axis=1)
        columns = w["vectors"][windows].reshape(len(views), WIDTH, KERNEL * VECTOR)
        answers = np.maximum(columns @ w["kernel"] + w["bias"], 0)
        places = [answers[:, a:b].argmax(axis=1) + a for a, b in self.REGIONS]
        strongest = np.concatenate([np.take_along_axis(answers, p[:, None], 1)[:, 0] for p in places], axis=1)
        return strongest @ w["out"] + w["out_bias"], {"windows": windows, "places": places, "strongest": strongest}

    def _gradients(self, views: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        logits, held = self._forward(views)
        error = ((1 / (1 + np.exp(-logits))) - labels).astype(np.float32) / len(views)
        back = error[:, None] * self.weights["out"] * (held["strongest"] > 0)
        rows = np.arange(len(views))[:, None]
        # Only the strongest answer of a filter in a region passes its error on: to each character that it read, by place in the kernel.
        read = np.concatenate([held["windows"][rows, place] for place in held["places"]], axis=1).astype(np.int64)
        filters = np.tile(np.arange(FILTERS), len(self.REGIONS))
        cells = (read * KERNEL + np.arange(KERNEL)) * FILTERS + filters[:, None]
        passed = np.bincount(cells.ravel(), np.repeat(back.ravel(), KERNEL), CHARACTERS * KERNEL * FILTERS)
        passed = passed.reshape(CHARACTERS, KERNEL * FILTERS).astype(np.float32)
        kernel = (self.weights["vectors"].T @ passed).reshape(VECTOR, KERNEL, FILTERS).transpose(1, 0, 2).reshape(-1, FILTERS)
        vectors = passed @ self.weights["kernel"].reshape(KERNEL, VECTOR, FILTERS).transpose(0, 2, 1).reshape(-1, VECTOR)
        bias = back.reshape(len(views), -1, FILTERS).sum(axis=(0, 1))
        return {"vectors": vectors, "kernel": kernel, "bias": bias, "out": held["strongest"].T @ error, "out_bias": error.sum(keepdims=True)}

    def fit(self, views: np.ndarray, labels: np.ndarray, steps: int = 300, batch: int = 128, rate: float = 0.01, seed: int = 5) -> None:
        """Adam over shuffled batches, in whole rounds of at least ``steps`` batches together."""
        random = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        while step < steps:
            order = random.permutation(len(views))
            for begin in range(0, len(order), batch):
                step += 1
                chosen = order[begin : begin + batch]
                for k, g in self._gradients(views[chosen], labels[chosen]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-7)

    def packed(self) -> bytes:
        """All weights in one piece, in the order that :meth:`take_mean` reads."""
        return b"".join(w.tobytes() for w in self.weights.values())

    def take_mean(self, packed: list[bytes]) -> None:
        """Takes the mean of the weights of models that were trained apart."""
        mean = np.mean([np.frombuffer(p, np.float32) for p in packed], axis=0, dtype=np.float64).astype(np.float32)
        ends = np.cumsum([w.size for w in self.weights.values()])
        self.weights = {k: part.reshape(w.shape) for (k, w), part in zip(self.weights.items(), np.split(mean, ends[:-1]))}

    def calibrate(self, views: np.ndarray, labels: np.ndarray, recall: float) -> None:
        """Fits a logistic curve to held-back findings, then takes the highest threshold that keeps the recall."""
        self.calibrate_counts(self.logits(views), labels, np.ones(len(labels)), recall)

    def calibrate_counts(self, logits: np.ndarray, labels: np.ndarray, counts: np.ndarray, recall: float) -> None:
        """:meth:`calibrate` from how often each output occurs with each label."""
        positive, total = counts[labels > 0].sum(), counts.sum()
        # Smoothed targets keep the curve finite when the classes part cleanly.
        targets = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (total - positive + 2))
        design = np.stack([logits, np.ones_like(logits)])
        start = parameters = np.array([1.0, 0.0])
        loss = lambda p: counts @ (np.logaddexp(0, p @ design) - targets * (p @ design)) + 5e-4 * ((p - start) ** 2).sum()
        for _ in range(50):
            chance = 1 / (1 + np.exp(-np.clip(parameters @ design, -30, 30)))
            slope = design @ (counts * (chance - targets)) + 1e-3 * (parameters - start)
            curve = (design * counts * chance * (1 - chance)) @ design.T + 1e-3 * np.eye(2)
            step = np.linalg.solve(curve, slope)
            # Far from the best curve a whole step may overshoot it.
            while np.abs(step).max() > 1e-9 and loss(parameters - step) > loss(parameters):
                step /= 2
            parameters = parameters - step
        self.scale, self.shift = parameters
        chances = self._chances(logits[labels > 0])
        order = np.argsort(chances)
        reached = np.cumsum(counts[labels > 0][order])
        self.threshold = float(chances[order][np.searchsorted(reached, int((1 - recall) * positive), "right")])

    def logits(self, views: np.ndarray) -> np.ndarray:
        """The network's outputs before calibration."""
        return np.concatenate([self._forward(views[i : i + 512])[0] for i in range(0, len(views), 512)] or [np.empty(0)]).astype(np.float64)

    def _chances(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * logits + self.shift, -30, 30)))

    def chances(self, views: np.ndarray) -> np.ndarray:
        return self._chances(self.logits(views))
