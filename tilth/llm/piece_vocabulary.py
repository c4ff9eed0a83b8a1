"""A SentencePiece vocabulary stored as a byte trie with a cost for each piece."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "

# Costs are fixed-point integers in units of 1 / COST_SCALE nats, so sums and ties are exact.
COST_SCALE = 1 << 16

DEAD_END, ROOT = 0, 1

# This byte is invalid in UTF-8, so it is always encoded as a standalone fallback piece.
SEPARATOR_BYTE = b"\xfe"


class Vocabulary:
    """The vocabulary of a SentencePiece model with byte fallback.

    ``steps[node, byte]`` is the trie transition table, ``piece_at[node]`` is the id of the piece
    ending at a node or -1, and ``costs`` are negative log probabilities. Unigram models provide
    these directly. BPE models only rank pieces, so their probabilities are estimated by Zipf's law.
    ``is_cut[before, after]`` is true if no piece or character spans the two adjacent bytes.
    """

    def __init__(self, model_proto: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        ids = list(range(model.get_piece_size()))
        pieces = model.id_to_piece(ids)
        is_byte = np.array(model.is_byte(ids))
        is_control_or_unused = np.array(model.is_control(ids)) | model.is_unused(ids)
        normal_ids = np.flatnonzero(
            ~(is_byte | is_control_or_unused | model.is_unknown(ids))
        )

        texts = [b""] * len(ids)
        texts[model.unk_id()] = UNKNOWN_TEXT.encode()
        for piece_id in normal_ids:
            texts[piece_id] = pieces[piece_id].replace(SPACE_MARKER, " ").encode()
        if is_byte.sum() != 256:
            raise ValueError("the model must have byte fallback")
        self.byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        for byte, piece_id in enumerate(self.byte_pieces):
            texts[piece_id] = bytes([byte])

        self.texts = pa.array(texts, pa.binary())
        self.costs = _compute_piece_costs(np.array(model.get_score(ids)), normal_ids)
        self.steps, self.piece_at = _build_trie(
            {texts[piece_id]: piece_id for piece_id in normal_ids.tolist()}
        )
        self.is_cut = _build_boundary_table(
            [texts[piece_id] for piece_id in normal_ids]
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of piece ids to bytes, stripping the leading space added by encoding."""
        pieces = self.texts.take(ids.flatten()).fill_null(b"")
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0))).astype(
            np.int32
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces, mask=ids.is_null()), b""
        )
        stripped = pc.binary_replace_slice(joined, 0, 1, "")
        return pc.if_else(pc.starts_with(joined, " "), stripped, joined)


def _compute_piece_costs(scores: np.ndarray, normal_ids: np.ndarray) -> np.ndarray:
    """Compute each piece's cost. Fallback bytes cost the same as the rarest normal piece."""
    neg_log_probs = -scores[normal_ids]
    if np.array_equal(neg_log_probs, neg_log_probs.round()):
        ranks = neg_log_probs.argsort(kind="stable").argsort() + 1
        neg_log_probs = np.log(ranks * (1 / ranks).sum())
    costs = np.full(len(scores), neg_log_probs.max())
    costs[normal_ids] = neg_log_probs
    return (costs * COST_SCALE).round().astype(np.int64)


def _build_boundary_table(pieces: list[bytes]) -> np.ndarray:
    """Flag byte pairs that occur in no piece and whose second byte starts a character."""
    is_boundary = np.tile((np.arange(256) & 0xC0) != 0x80, (256, 1))
    piece_bytes = np.frombuffer(SEPARATOR_BYTE.join(pieces), np.uint8)
    is_boundary[piece_bytes[:-1], piece_bytes[1:]] = False
    return is_boundary


def _build_trie(piece_to_id: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Build the trie's transitions and piece ids. Leaves come last and need no transition rows."""
    internal = sorted(
        {text[:length] for text in piece_to_id for length in range(len(text))}
    )
    leaves = sorted(piece_to_id.keys() - set(internal))
    nodes = {prefix: node_id for node_id, prefix in enumerate(internal + leaves, ROOT)}
    transitions = np.full(
        (len(internal) + ROOT, 256), DEAD_END, np.min_scalar_type(len(nodes) + ROOT)
    )
    children = list(nodes)[1:]
    parents = [nodes[text[:-1]] for text in children]
    last_bytes = [text[-1] for text in children]
    transitions[parents, last_bytes] = np.arange(len(children)) + ROOT + 1
    return transitions, np.array(
        [-1, *(piece_to_id.get(prefix, -1) for prefix in nodes)], np.int32
    )
