"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A bag is a run of consecutive feature rows, and only bags have labels. The model encodes each
instance, weights it within its bag using gated attention, and scores the weighted mean of the
instance embeddings.
"""

import numpy as np

from furrow.llm.arrays import sizes_to_offsets, sizes_to_run_ids, concat_ranges

CODE_UNITS, GATE_UNITS = 32, 16
STEPS = 600
BATCH_BAGS = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4

# Adam's decay rates (beta1 and beta2) for the first and second moments of the gradient.
_MOMENTUM, _SMOOTHING = 0.9, 0.999

Weights = dict[str, np.ndarray]


def init_weights(num_features: int, seed: int = 0) -> Weights:
    """Return untrained weights, which score every bag 0.5. A layer's last row is its bias."""
    rng = np.random.default_rng(seed)

    def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in + 1, fan_out))

    return {
        "encoder": init_layer(num_features, CODE_UNITS),
        "content": init_layer(CODE_UNITS, GATE_UNITS),
        "gate": init_layer(CODE_UNITS, GATE_UNITS),
        "attention": init_layer(GATE_UNITS, 1),
        "score": np.zeros((CODE_UNITS + 1, 1)),
    }


class ForwardPass:
    """A forward pass over bags of the given ``sizes``. Bags must not be empty.

    Attributes:
        attention: Each instance's attention weight. Weights sum to 1 within a bag.
        scores: Each bag's probability of label 1.
    """

    def __init__(self, weights: Weights, features: np.ndarray, sizes: np.ndarray):
        self.weights, self.inputs = weights, {}
        self.starts = sizes_to_offsets(sizes)[:-1]
        self.bags = sizes_to_run_ids(sizes)
        self.codes = np.tanh(self._apply("encoder", features))
        self.content = np.tanh(self._apply("content", self.codes))
        self.gate = _sigmoid(self._apply("gate", self.codes))
        logits = self._apply("attention", self.content * self.gate)[:, 0]
        exp_logits = np.exp(
            logits - np.maximum.reduceat(logits, self.starts)[self.bags]
        )
        self.attention = (
            exp_logits / np.add.reduceat(exp_logits, self.starts)[self.bags]
        )
        self.pooled = np.add.reduceat(self.attention[:, None] * self.codes, self.starts)
        self.scores = _sigmoid(self._apply("score", self.pooled))[:, 0]

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean cross-entropy loss for each layer."""
        grads = {}

        def backward(layer: str, grad_output: np.ndarray) -> np.ndarray:
            grads[layer] = np.vstack(
                [self.inputs[layer].T @ grad_output, grad_output.sum(axis=0)]
            )
            return grad_output @ self.weights[layer][:-1].T

        grad_pooled = backward("score", (self.scores - labels)[:, None] / len(labels))
        grad_codes = self.attention[:, None] * grad_pooled[self.bags]
        grad_logits = (grad_codes * (self.codes - self.pooled[self.bags])).sum(
            axis=1, keepdims=True
        )
        grad_gated = backward("attention", grad_logits)
        grad_codes += backward(
            "content", grad_gated * self.gate * (1 - self.content**2)
        )
        grad_codes += backward(
            "gate", grad_gated * self.content * self.gate * (1 - self.gate)
        )
        backward("encoder", grad_codes * (1 - self.codes**2))
        return grads

    def _apply(self, layer: str, inputs: np.ndarray) -> np.ndarray:
        self.inputs[layer] = inputs
        return inputs @ self.weights[layer][:-1] + self.weights[layer][-1]


def fit(
    features: np.ndarray, sizes: np.ndarray, labels: np.ndarray, seed: int = 0
) -> Weights:
    """Train all layers jointly with Adam. Return untrained weights if there are no bags."""
    weights = init_weights(features.shape[1], seed)
    rng = np.random.default_rng(seed)
    if not len(labels):
        return weights
    feature_mean = features.mean(axis=0, dtype=np.float64)
    offsets = sizes_to_offsets(sizes)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)

    for step in range(1, STEPS + 1):
        bags = rng.choice(len(labels), min(BATCH_BAGS, len(labels)), replace=False)
        forward = ForwardPass(
            weights,
            features[concat_ranges(offsets[bags], sizes[bags])] - feature_mean,
            sizes[bags],
        )
        step_size = LEARNING_RATE * (1 - step / (STEPS + 1))
        step_size *= np.sqrt(1 - _SMOOTHING**step) / (1 - _MOMENTUM**step)
        for layer, grad in forward.gradients(labels[bags]).items():
            grad += WEIGHT_DECAY * weights[layer]
            first_moments[layer] = (
                _MOMENTUM * first_moments[layer] + (1 - _MOMENTUM) * grad
            )
            second_moments[layer] = (
                _SMOOTHING * second_moments[layer] + (1 - _SMOOTHING) * grad**2
            )
            weights[layer] -= (
                step_size
                * first_moments[layer]
                / (np.sqrt(second_moments[layer]) + 1e-8)
            )

    weights["encoder"][-1] -= feature_mean @ weights["encoder"][:-1]
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
