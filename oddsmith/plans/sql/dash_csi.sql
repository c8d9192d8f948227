-- uses: feature_csi, iv_ranking
SELECT feature_csi.*, iv FROM feature_csi JOIN iv_ranking USING (feature)
