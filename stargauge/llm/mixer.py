"""Online logistic mixing of bit predictions, vectorized across texts (Mahoney, 2005).

Every text starts from the same weights and trains only on its own preceding bits, so its cost is an
achievable code length and does not depend on the other texts in the batch.
"""

from collections.abc import Iterator

import numpy as np

N_GATES = 4
# Quantization step of the stored logits.
LOGIT_STEP = 1 / 12

INITIAL_WEIGHT_SUM = 1.15
MIXER_RATE, REFINER_RATE = 0.06, 0.02
# Initial value of the AdaGrad squared-gradient accumulator, which damps the first updates.
INITIAL_SQUARED_GRADIENTS = 8.0
MAX_LOGIT = 16
# The refiner treats a prediction as fully confident at or above this logit magnitude.
CONFIDENT_LOGIT = 4
# Number of nibbles mixed at once, chosen so that the working set fits in the CPU cache.
_NIBBLES_PER_BATCH = 6000


def iter_update_ranges(length: int) -> Iterator[range]:
    """Yield the nibble ranges between weight updates, starting short and growing longer."""
    start = 0
    while start < length:
        update_range = range(start, start + min(max(start // 3, 64), 3000))
        yield update_range
        start = update_range.stop


def compute_code_lengths(
    logits: np.ndarray, gates: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the code length of each text in bits.

    ``logits`` has one row per predictor and one column per nibble, plus a trailing column of zeros
    for padding. Each integer packs four signed bytes: the logits of the observed bits.

    The nibble's gate and the bit position select the weights used to sum the logits. The sum is
    then scaled by a factor interpolated between a low-confidence and a high-confidence value, which
    corrects over- and underconfidence.
    """
    order = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[order]
    lengths = np.diff(offsets)[order]
    weights = _init_adagrad_state(
        (len(logits), len(order), N_GATES, 4), INITIAL_WEIGHT_SUM / len(logits)
    )
    factors = _init_adagrad_state((len(order), 2), 1.0)
    code_lengths = np.zeros(len(order))
    for update_range in iter_update_ranges(lengths.max(initial=0)):
        n_active = np.count_nonzero(lengths > update_range.start)
        batch_size = _NIBBLES_PER_BATCH // len(update_range)
        positions = np.arange(update_range.start, update_range.stop)
        for batch_start in range(0, n_active, batch_size):
            batch = slice(batch_start, min(batch_start + batch_size, n_active))
            is_padding = positions >= lengths[batch, None]
            indices = np.where(is_padding, len(gates), starts[batch, None] + positions)
            inputs = (
                logits.take(indices, axis=1)[..., None].view(np.int8).astype(np.float32)
            )
            batch_gates = gates.take(indices, mode="clip")
            costs = _mix_and_update(
                inputs, batch_gates, weights[:, :, batch], factors[:, batch]
            )
            # Padding bits have zero logits, so each costs exactly one bit and has no gradient.
            code_lengths[order[batch]] += costs - 4 * is_padding.sum(axis=1)
    return code_lengths


def _mix_and_update(
    inputs: np.ndarray, gates: np.ndarray, weights: np.ndarray, factors: np.ndarray
):
    """Return each text's cost for one nibble range, and update its weights and factors in place."""
    text_indices = np.arange(len(gates))[:, None]
    weight_sets = (weights[0] * np.float32(LOGIT_STEP)).reshape(len(inputs), -1, 4)
    weighted = weight_sets.take(text_indices * N_GATES + gates, axis=1)
    weighted *= inputs
    mixed = weighted.sum(axis=0).reshape(len(gates), -1)

    confident = mixed * np.abs(mixed * (1 / CONFIDENT_LOGIT)).clip(0, 1)
    uncertain = mixed - confident
    neg_logits = uncertain * -factors[0, :, :1] - confident * factors[0, :, 1:]
    odds_against = np.exp(neg_logits.clip(-MAX_LOGIT, MAX_LOGIT))
    inverse_probs = odds_against + 1
    errors = odds_against / inverse_probs

    _adagrad_update(
        factors,
        np.array([np.vecdot(errors, uncertain), np.vecdot(errors, confident)]).T,
        REFINER_RATE,
    )
    inputs *= errors.reshape(inputs.shape[1:])
    gradients_by_gate = (gates[:, None] == np.arange(N_GATES)[:, None]).astype(
        np.float32
    ) @ inputs
    _adagrad_update(weights, gradients_by_gate * np.float32(LOGIT_STEP), MIXER_RATE)
    return np.log2(inverse_probs).sum(axis=1)


def _init_adagrad_state(shape: tuple[int, ...], initial_value: float) -> np.ndarray:
    """Return the initial parameters stacked with their squared-gradient accumulators."""
    return np.stack(
        [
            np.full(shape, initial_value, np.float32),
            np.full(shape, INITIAL_SQUARED_GRADIENTS, np.float32),
        ]
    )


def _adagrad_update(
    state: np.ndarray, gradients: np.ndarray, learning_rate: float
) -> None:
    state[1] += gradients**2
    state[0] += learning_rate * gradients / np.sqrt(state[1])
