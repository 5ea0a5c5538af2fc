"""Operations that prepare text for training language models: filtering, matching, mixing and sharding."""
