"""The warehouse jobs fed by Structured Streaming: facts, monthly sales, order validation and the
customer history, each restartable from its checkpoint without loss or duplication."""
