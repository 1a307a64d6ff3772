"""Train models on past elections to predict the winners of the next one."""
