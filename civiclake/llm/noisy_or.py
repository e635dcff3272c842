"""Multiple-instance learning with a noisy-or (Maron and Lozano-Pérez, 1998; Viola, Platt and Zhang, 2006).

An instance is positive with probability ``sigmoid(bias + sum of its feature weights)``. A bag is negative only if all
its instances are negative and the leak, which models unobserved causes, is inactive. The hazard, ``-log P(negative)``,
is therefore a sum of softplus terms.
"""

from dataclasses import dataclass

import numpy as np

from civiclake.llm.gru import Adam

_INITIAL_BIAS = -9.0
_INITIAL_LEAK = -5.0


@dataclass
class Bags:
    """Labelled bags, with instance counts in `sizes` and sample weights in `weights`.

    Only instances with features are stored: instance i is in ``bag_of[i]``, and ``instances[j]`` has ``features[j]``.
    """

    labels: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray
    bag_of: np.ndarray
    instances: np.ndarray
    features: np.ndarray


def softplus(logits):
    return np.logaddexp(0, logits)


def probability(hazard):
    return -np.expm1(-hazard)


def gradients(bags: Bags, model: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Return the gradients of the weighted negative log-likelihood for ``weights``, ``bias`` and ``leak``."""
    n_bags = len(bags.labels)
    logits = model["bias"] + np.bincount(
        bags.instances, model["weights"][bags.features], len(bags.bag_of)
    )
    n_featureless = bags.sizes - np.bincount(bags.bag_of, minlength=n_bags)
    instance_hazard = softplus(logits)
    featureless_hazard = softplus(model["bias"])
    leak_hazard = softplus(model["leak"])
    hazard = (
        np.bincount(bags.bag_of, instance_hazard, n_bags)
        + n_featureless * featureless_hazard
        + leak_hazard
    )
    d_hazard = bags.weights * np.where(
        bags.labels, -np.exp(-hazard) / probability(hazard), 1
    )
    d_logits = d_hazard[bags.bag_of] * probability(instance_hazard)
    return {
        "weights": np.bincount(
            bags.features, d_logits[bags.instances], len(model["weights"])
        ).astype(float),
        "bias": d_logits.sum()
        + d_hazard @ n_featureless * probability(featureless_hazard),
        "leak": d_hazard.sum() * probability(leak_hazard),
    }


def fit(
    bags: Bags, initial_weights: np.ndarray, l1_penalties: np.ndarray, n_steps: int
) -> dict[str, np.ndarray]:
    """Maximise the L1-regularised log-likelihood with Adam, starting from `initial_weights`.

    Weights are constrained to be non-negative: a feature can raise an instance's probability but never lower it.
    """
    model = {
        "weights": initial_weights.astype(float),
        "bias": np.array([_INITIAL_BIAS]),
        "leak": np.array([_INITIAL_LEAK]),
    }
    optimizer = Adam(model, max_norm=np.inf)
    for step in range(n_steps):
        grads = gradients(bags, model)
        grads["weights"] += l1_penalties
        optimizer.step(grads, 0.3 * (1 - step / n_steps))
        np.maximum(model["weights"], 0, out=model["weights"])
    return model
