FROM build_sequences
