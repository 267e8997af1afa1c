"""Toxicity scoring using a subsequence-kernel SVM with Nyström approximation."""

from skylag.llm.toxicity.detector import REJECT_FROM, ToxicityDetector

__all__ = ["REJECT_FROM", "ToxicityDetector"]
