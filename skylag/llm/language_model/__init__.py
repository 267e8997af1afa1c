"""A hierarchical Pitman-Yor language model with fully distributed training and scoring."""

from skylag.llm.language_model.model import PitmanYorModel

__all__ = ["PitmanYorModel"]
