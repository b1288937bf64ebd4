SELECT * FROM build_sequences WHERE days_past <= 365 AND sequencer = 'Core Lab'
