"""DataFrame operators: messages, turns, lifecycle, checkpoints, scores, export."""
