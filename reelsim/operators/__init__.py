"""DataFrame-to-DataFrame operators: profiles, similar items, neighbourhood and factor models, evaluation."""
