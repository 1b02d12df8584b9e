"""Model parameter records and their distributed maximum-likelihood fits."""

from clvspark.models.records import PurchaseModel, SpendModel

__all__ = ["PurchaseModel", "SpendModel"]
