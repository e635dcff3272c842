"""Pretrained transformer models in ONNX format. Requires the ``onnxruntime`` and ``tokenizers`` packages.

A model is a folder with ``model.onnx`` and ``tokenizer.json`` that every executor can read, on a shared mount or
shipped with ``--archives``. Texts longer than the context window are split into multiple windows, never truncated.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np

from civiclake.search.embedding import BatchEmbedder
from civiclake.search.rerank import BatchPairModel

_WINDOW_BATCH_SIZE = 32


def sentence_model(model_dir: str, window: int = 256) -> BatchEmbedder:
    """Create an embedder that mean-pools the token outputs of a sentence encoder such as all-MiniLM-L6-v2."""

    def load() -> Callable[[np.ndarray], np.ndarray]:
        model = _Transformer(model_dir)
        max_tokens = window - model.tokenizer.num_special_tokens_to_add(False)

        def encode(texts: np.ndarray) -> np.ndarray:
            windows = [
                (row, (text_tokens,))
                for row, text in enumerate(texts)
                for text_tokens in model.pieces(text, max_tokens)
            ]
            sums = [0.0] * len(texts)
            for row, length, output in model.run(windows):
                sums[row] = sums[row] + output[:length].sum(axis=0)
            return np.stack(sums)

        return encode

    return BatchEmbedder(load)


def pair_model(model_dir: str, window: int = 512) -> BatchPairModel:
    """Wrap a cross-encoder such as ms-marco-MiniLM-L-6-v2. A pair's score is the maximum over its windows."""

    def load() -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        model = _Transformer(model_dir)
        max_tokens = window - model.tokenizer.num_special_tokens_to_add(True)

        def score(questions: np.ndarray, texts: np.ndarray) -> np.ndarray:
            windows = [
                (row, (question_tokens, text_tokens))
                for row, (question, text) in enumerate(zip(questions, texts))
                for question_tokens in model.pieces(question, max_tokens // 2)
                for text_tokens in model.pieces(text, max_tokens - len(question_tokens))
            ]
            scores = np.full(len(texts), -np.inf)
            for row, _, output in model.run(windows):
                scores[row] = max(scores[row], output.ravel()[0])
            return scores

        return score

    return BatchPairModel(load)


class _Transformer:
    def __init__(self, model_dir: str):
        import onnxruntime
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(f"{model_dir}/tokenizer.json")
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            f"{model_dir}/model.onnx", options, ["CPUExecutionProvider"]
        )

    def pieces(self, text: str, max_tokens: int) -> list:
        """Tokenize the full text and split it into consecutive sequences of at most `max_tokens`."""
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(max_tokens)
        return [encoding, *encoding.overflowing]

    def run(
        self, windows: Sequence[tuple[int, tuple]]
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield each window's row index, length and model output. Windows are batched by length to reduce padding."""
        encoded = sorted(
            ((row, self.tokenizer.post_process(*parts)) for row, parts in windows),
            key=lambda w: len(w[1]),
        )
        for start in range(0, len(encoded), _WINDOW_BATCH_SIZE):
            rows, batch = zip(*encoded[start : start + _WINDOW_BATCH_SIZE])
            lengths = [len(encoding) for encoding in batch]
            for encoding in batch:
                encoding.pad(lengths[-1])
            inputs = {
                "input_ids": [encoding.ids for encoding in batch],
                "attention_mask": [encoding.attention_mask for encoding in batch],
                "token_type_ids": [encoding.type_ids for encoding in batch],
            }
            feed = {
                entry.name: np.array(inputs[entry.name], np.int64)
                for entry in self._session.get_inputs()
            }
            yield from zip(rows, lengths, self._session.run(None, feed)[0])
