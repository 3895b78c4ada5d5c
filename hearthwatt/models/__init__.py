"""Model training, inference and persistence. Data stays on the cluster; only model parameters are collected."""
