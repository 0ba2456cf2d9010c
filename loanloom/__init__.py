"""Credit-default modelling on Spark: feature engineering, training and scoring from loan histories."""

__version__ = "0.1.0"
