"""Structured Streaming jobs: incremental consumers, running counts, the gate, landing.

Every stream keeps its progress and state in a checkpoint on shared storage and is
meant to run with ``trigger(availableNow=True)`` after each upstream append: it
processes everything new, then stops. A restart resumes from the checkpoint without
losing or repeating work.
"""
