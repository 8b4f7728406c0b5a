"""DataFrame transformations: cleaning, components, clustering, profiles and scoring."""
