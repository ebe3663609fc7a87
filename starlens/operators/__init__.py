"""DataFrame -> DataFrame operators: cleaning, star schema, RFM, features, PCA."""
