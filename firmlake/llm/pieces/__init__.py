"""SentencePiece encoding (using batched Viterbi search) and decoding."""
