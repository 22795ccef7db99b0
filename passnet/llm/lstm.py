"""A small character-level bidirectional LSTM in NumPy, with backpropagation through time.

The input and forget gates are coupled (Greff et al., 2017), which keeps the cell state between -1 and 1 for any window
length. Array axes are (position, direction, feature, window), so each time step takes only a few vectorised operations.
"""

from typing import NamedTuple

import numpy as np

HIDDEN = 12
EMBEDDED = 7

_WRITE, _SHOW, _PROPOSAL = (
    slice(gate * HIDDEN, (gate + 1) * HIDDEN) for gate in range(3)
)


class Network(NamedTuple):
    """Model weights or their gradients. ``cells`` holds the gate weights for the previous hidden state, embedding and bias."""

    embedding: np.ndarray
    cells: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, vocab_size: int, num_tags: int, rng: np.random.Generator
    ) -> "Network":
        embedding = rng.normal(0, 0.5, (EMBEDDED, vocab_size))
        cells = rng.normal(0, 0.15, (2, 3 * HIDDEN, HIDDEN + EMBEDDED + 1))
        # Initialise the input gate biases for memory timescales from one to about twenty characters.
        cells[:, _WRITE, -1] = np.linspace(-1.5, 0.5, HIDDEN)
        weights = (
            embedding,
            cells,
            rng.normal(0, 0.15, (2, num_tags, HIDDEN)),
            np.zeros((num_tags, 1)),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    def read(self, windows: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the forward pass (one window per column) and return each step's input. ``cache`` collects activations for training."""
        seq_len, batch_size = windows.shape
        embedded = self.embedding.take(windows, axis=1).swapaxes(0, 1)
        inputs = np.empty(
            (seq_len + 1, 2, HIDDEN + EMBEDDED + 1, batch_size), np.float32
        )
        inputs[0, :, :HIDDEN], inputs[:, :, -1] = 0, 1
        inputs[:-1, 0, HIDDEN:-1], inputs[:-1, 1, HIDDEN:-1] = embedded, embedded[::-1]
        cell_state = np.zeros((2, HIDDEN, batch_size), np.float32)
        for step in range(seq_len):
            gates = self.cells @ inputs[step]
            np.tanh(gates, out=gates)
            sigmoid_gates = gates[:, : _SHOW.stop]
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            cell_delta = gates[:, _PROPOSAL] - cell_state
            cell_state += gates[:, _WRITE] * cell_delta
            cell_tanh = np.tanh(cell_state)
            np.multiply(gates[:, _SHOW], cell_tanh, out=inputs[step + 1, :, :HIDDEN])
            if cache is not None:
                cache.append((gates, cell_delta, cell_tanh))
        return inputs

    def emissions(self, inputs: np.ndarray) -> np.ndarray:
        """Compute the score of each tag at each position from the hidden states returned by ``read``."""
        scores_by_direction = self.output @ inputs[1:, :, :HIDDEN]
        return scores_by_direction[:, 0] + scores_by_direction[::-1, 1] + self.bias

    def gradients(
        self,
        windows: np.ndarray,
        inputs: np.ndarray,
        cache: list,
        grad_emissions: np.ndarray,
    ) -> "Network":
        """Backpropagate the gradient of the emissions to all weights."""
        grad_outputs = np.stack([grad_emissions, grad_emissions[::-1]], axis=1)
        grad_hidden = self.output.mT @ grad_outputs
        grad_gates = np.empty((len(cache), *cache[0][0].shape), np.float32)
        grad_inputs, grad_cell = np.zeros_like(inputs), 0
        for step, (gates, cell_delta, cell_tanh) in reversed(list(enumerate(cache))):
            input_gate = gates[:, _WRITE]
            output_gate = gates[:, _SHOW]
            candidate = gates[:, _PROPOSAL]
            grad_cell_tanh = (
                grad_hidden[step] + grad_inputs[step + 1, :, :HIDDEN]
            ) * output_gate
            grad_cell = grad_cell + grad_cell_tanh * (1 - cell_tanh**2)
            grad_candidate = grad_cell * input_gate
            grad_gates[step, :, _WRITE] = (
                grad_candidate * cell_delta * 2 * (1 - input_gate)
            )
            grad_gates[step, :, _SHOW] = (
                grad_cell_tanh * cell_tanh * 2 * (1 - output_gate)
            )
            grad_gates[step, :, _PROPOSAL] = grad_candidate * (1 - candidate**2)
            grad_cell -= grad_candidate
            grad_inputs[step] = self.cells.mT @ grad_gates[step]
        grad_embedded = (
            grad_inputs[:-1, 0, HIDDEN:-1] + grad_inputs[:-1, 1, HIDDEN:-1][::-1]
        )
        vocab_size = self.embedding.shape[1]
        return Network(
            np.array(
                [
                    np.bincount(windows.ravel(), row.ravel(), vocab_size)
                    for row in grad_embedded.swapaxes(0, 1)
                ]
            ),
            (grad_gates @ inputs[:-1].mT).sum(axis=0),
            (grad_outputs @ inputs[1:, :, :HIDDEN].mT).sum(axis=0),
            grad_emissions.sum(axis=(0, 2))[:, None],
        )
